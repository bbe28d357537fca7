"""Term extraction for the toxicity model, with normalization of simple obfuscations.

Words are lowercased and stripped of non-letters, and spaced-out letters are rejoined. Long words
and lines in scripts without spaces are split into overlapping windows. Boundary markers at both
ends let the kernel distinguish the start of a word from its middle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagetide.llm.texts import (
    WordBatch,
    counts_to_offsets,
    counts_to_segment_ids,
    split_words,
)

_START, _END = "^", "$"
_WINDOW_SIZE = 18
_STRIDE = 6


class Terms(NamedTuple):
    """The distinct ``words``, with boundary markers, in a batch of ``count`` texts.

    For each term position, in order, ``ids`` holds the word index and ``rows`` the text index.
    """

    words: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    count: int

    def best_places(
        self, scores: np.ndarray, eligible: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the top ``k`` eligible positions in each text by word score, padded with -1."""
        positions = np.flatnonzero(eligible)
        positions = positions[
            np.lexsort((-scores[self.ids[positions]], self.rows[positions]))
        ]
        rows = self.rows[positions]
        ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
        top_positions = np.full((self.count, k), -1)
        top_positions[rows[ranks < k], ranks[ranks < k]] = positions[ranks < k]
        return top_positions

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        """Count the distinct words that precede each word at ``positions``.

        Unlike raw frequency, this count is not inflated by duplicate texts or passages.
        """
        bigrams = (
            self.ids[positions].astype(np.int64) * len(self.words)
            + self.ids[positions - 1]
        )
        distinct = pc.unique(pa.array(bigrams)).to_numpy()
        return np.bincount(
            distinct // max(len(self.words), 1), minlength=len(self.words)
        )


def extract_terms(texts: pa.LargeStringArray) -> Terms:
    """Extract terms from a batch of texts, normalizing each distinct token only once."""
    tokens = _join_spaced_letters(split_words(texts))
    encoded_tokens = tokens.values.dictionary_encode()
    letters = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", ""
    )
    marked_words = pc.binary_join_element_wise(
        _START, letters.cast(pa.string()), _END, ""
    )

    lengths = pc.utf8_length(marked_words).to_numpy()
    window_counts = np.where(
        lengths > 2, 1 + np.maximum(0, -((_WINDOW_SIZE - lengths) // _STRIDE)), 0
    )
    windows = _sliding_windows(marked_words, window_counts).dictionary_encode()

    token_indices = encoded_tokens.indices.to_numpy()
    repeats = window_counts[token_indices]
    shifts = (
        counts_to_offsets(window_counts)[token_indices]
        - counts_to_offsets(repeats)[:-1]
    )
    ids = windows.indices.to_numpy()[
        np.repeat(shifts, repeats) + np.arange(repeats.sum())
    ]
    words = windows.dictionary.to_numpy(zero_copy_only=False).astype(
        f"<U{_WINDOW_SIZE}"
    )
    return Terms(
        words, ids, np.repeat(counts_to_segment_ids(tokens.counts), repeats), len(texts)
    )


def strip_boundary_markers(words: np.ndarray) -> np.ndarray:
    """Remove the start and end markers from each word."""
    return np.strings.strip(words, _START + _END)


def _join_spaced_letters(words: WordBatch) -> WordBatch:
    """Merge each run of three or more single-character words into one word."""
    is_single_char = pc.utf8_length(words.values).to_numpy() == 1
    continues_run = np.append(is_single_char & np.roll(is_single_char, 1), False)
    continues_run[words.offsets] = False
    joins_previous = (
        continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1))
    )[:-1]
    runs = pa.LargeListArray.from_arrays(
        np.flatnonzero(np.append(~joins_previous, True)), words.values
    )
    separator = pa.scalar("", pa.large_string())
    return WordBatch(
        pc.binary_join(runs, separator),
        counts_to_offsets(~joins_previous)[words.offsets],
    )


def _sliding_windows(words: pa.StringArray, counts: np.ndarray) -> pa.StringArray:
    """Split each word into the given number of sliding windows and return a flat array."""
    long_indices = np.flatnonzero(counts > 1)
    substrings = [
        word[start : start + _WINDOW_SIZE]
        for word, count in zip(
            words.take(long_indices).to_pylist(), counts[long_indices]
        )
        for start in range(0, count * _STRIDE, _STRIDE)
    ]
    word_indices = counts_to_segment_ids(counts)
    windows = pa.array(substrings, pa.string())
    return pc.replace_with_mask(
        words.take(word_indices), counts[word_indices] > 1, windows
    )
