"""Exact word, symbol and repetition counts used by simple quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagetide.llm.texts import (
    WordBatch,
    as_bytes,
    map_texts,
    counts_to_segment_ids,
    segment_sums,
    split_words,
    with_struct_fields,
)

# Characters that indicate tables, markup and decoration rather than prose.
SYMBOLS = b"#*$%&|<>"

_WINDOW_WORDS = 3
_COUNTS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint"
)


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for a null or empty text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that repeats within the text.
    """
    return with_struct_fields(docs, map_texts(_compute_text_counts, _COUNTS_SCHEMA))


def _compute_text_counts(texts: pa.Array) -> dict:
    words = split_words(texts)
    utf8_texts = as_bytes(texts)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in utf8_texts
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in utf8_texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.offsets),
    }


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams are extended one word at a time and pruned once they become unique. They are
    identified by exact integer ids rather than hashes.
    """
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    window_ids = counts_to_segment_ids(words.counts)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + _WINDOW_WORDS <= words.offsets[window_ids + 1]
    )
    window_ids = window_ids[starts]
    for step in range(_WINDOW_WORDS):
        extended_keys = pa.array(
            window_ids.astype(np.int64) * len(word_ids) + word_ids[starts + step]
        )
        window_ids = extended_keys.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return is_covered
