"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from pagetide.llm.texts import iter_chunks, map_texts, split_words

# Each distinct word is looked up once per slice, so large slices avoid most of the work.
SLICE_BYTES = 10 << 20

_MAX_CACHED_PIECES = 690_000
_MAX_CACHED_PIECE_CHARS = 32
_PIECES_PER_BATCH = 64
# Latin letters, excluding İ, whose lowercase form ends in a non-letter.
_STEM_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
_LETTERS = "".join(_STEM_PATTERN.findall("".join(map(chr, range(0x180)))))
_PLAIN_WORD_PATTERN = (
    rf"\A(?P<stem>{_STEM_PATTERN.pattern})(?P<tail>[.,:;!?)\"#$%&*]*)\z"
)
# Covers the word-boundary cases that tokenizers handle specially.
_PROBE_TEXT = " It's a  Probe,\tof 12 345\nwords .\r\n\n- (New York)\x0b\x0cMORE!? Maß: déjà; end... "
_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder(tokenizer_file: str, end_id: int) -> Encoder:
    """Load an encoder, enabling word-level caching if it yields the same ids on probe texts."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    max_id = max(end_id, *tokenizer.get_vocab().values())
    base_encoder = Encoder(
        tokenizer, end_id, np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    )
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return base_encoder

    def preprocess_letter(letter: str) -> str:
        normalized = tokenizer.normalizer.normalize_str(letter)
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    translation_table = {ord(letter): preprocess_letter(letter) for letter in _LETTERS}
    caching_encoder = replace(base_encoder, known={}, spelling=translation_table)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probes = pa.array(
        [_PROBE_TEXT, *(f"{token} {token.swapcase()}." for token in added_tokens)],
        pa.large_string(),
    )
    return (
        caching_encoder
        if caching_encoder.encode(probes).equals(base_encoder.encode(probes))
        else base_encoder
    )


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as token ids followed by ``end_id``, serialized as little-endian ``id_type``.

    A tokenizer spends most of its time on repeated words. If it drops whitespace, ignores case
    and splits off punctuation, each word's token ids are cached in ``known``, and ``spelling``
    maps each Latin letter to its normalized, pre-tokenized form. Without these two fields, whole
    texts are passed to the tokenizer. The ids are the same either way.
    """

    tokenizer: Tokenizer
    end_id: int
    id_type: np.dtype
    known: dict[str, bytes] | None = None
    spelling: dict[int, str] | None = None

    def encode(self, texts: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Return the serialized token ids of each text."""
        if self.known is None:
            ids = pa.array(self._tokenize(texts.to_pylist()), pa.large_binary())
        else:
            ids = self._by_words(texts)
        end_token = pa.scalar(self._serialize([self.end_id]), pa.large_binary())
        return pc.binary_join_element_wise(ids, end_token, _EMPTY_BINARY)

    def for_tasks(self, spark: SparkSession) -> Callable[[pa.Array], pa.Array]:
        """Return an ``encode`` function that uses one tokenizer and cache per Python worker."""
        # Each worker reuses its copy of a broadcast value across tasks.
        broadcast_fields = spark.sparkContext.broadcast(vars(self))

        def encode(texts: pa.Array) -> pa.Array:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            return Encoder(**broadcast_fields.value).encode(texts)

        return encode

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        encoded_words = words.values.dictionary_encode()
        stems, suffixes = pc.extract_regex(
            encoded_words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        pieces = pc.coalesce(
            pc.ascii_lower(stems), encoded_words.dictionary
        ), suffixes.fill_null("")
        ids = pc.binary_join_element_wise(*map(self._recall, pieces), _EMPTY_BINARY)
        ids_per_text = pa.LargeListArray.from_arrays(
            words.offsets, ids.take(encoded_words.indices)
        )
        return pc.binary_join(ids_per_text, _EMPTY_BINARY)

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up each piece's serialized ids in the ``known`` cache, tokenizing on a miss."""
        encoded_pieces = pieces.dictionary_encode()
        distinct = encoded_pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        piece_ids = list(map(self.known.get, distinct))
        missing = [index for index, ids in enumerate(piece_ids) if ids is None]
        for index, ids in zip(
            missing, self._tokenize_pieces([distinct[i] for i in missing])
        ):
            piece_ids[index] = ids
        if len(self.known) + len(missing) > _MAX_CACHED_PIECES:
            # Reset the cache and warm it with this slice's words, which are likely to recur.
            self.known.clear()
            missing = range(min(len(distinct), _MAX_CACHED_PIECES))
        cacheable = (
            index
            for index in missing
            if len(distinct[index]) <= _MAX_CACHED_PIECE_CHARS
        )
        self.known.update((distinct[index], piece_ids[index]) for index in cacheable)
        return pa.array(piece_ids, pa.large_binary()).take(encoded_pieces.indices)

    def _tokenize_pieces(self, pieces: list[str]) -> list[bytes]:
        """Tokenize pieces, normalizing stems per letter and passing them directly to the model."""
        stems = list(map(_STEM_PATTERN.fullmatch, pieces))
        non_stem_ids = iter(
            self._tokenize([piece for piece, stem in zip(pieces, stems) if not stem])
        )
        tokenize = self.tokenizer.model.tokenize

        def encode_stem(stem: str) -> bytes:
            return self._serialize(
                [token.id for token in tokenize(stem.translate(self.spelling))]
            )

        return [
            encode_stem(piece) if stem else next(non_stem_ids)
            for piece, stem in zip(pieces, stems)
        ]

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        return [
            self._serialize(encoding.ids)
            for batch in iter_chunks(texts, _PIECES_PER_BATCH)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def _serialize(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)


def token_ids(
    spark: SparkSession, encoder: Encoder, text: Column | str = "text"
) -> Column:
    """Return each text's token ids, including the end token id. Null is treated as empty."""
    encode = encoder.for_tasks(spark)
    id_type = encoder.id_type

    def encode_to_arrays(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(ids, id_type).astype(np.int32)
            for ids in encode(texts).to_pylist()
        ]

    return map_texts(encode_to_arrays, "array<int>", text, SLICE_BYTES)


def token_count(
    spark: SparkSession, encoder: Encoder, text: Column | str = "text"
) -> Column:
    """Return the length of ``token_ids`` without sending the ids back to Spark."""
    encode = encoder.for_tasks(spark)
    bytes_per_id = encoder.id_type.itemsize

    def count_tokens(texts: pa.Array) -> np.ndarray:
        return pc.binary_length(encode(texts)).to_numpy() // bytes_per_id

    return map_texts(count_tokens, "bigint", text, SLICE_BYTES)
