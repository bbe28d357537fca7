"""Order MinHash: locality-sensitive document signatures for edit distance.

Standard MinHash treats a text as a set of k-mers, so it ignores repetition and reordering. Here
each k-mer is tagged with its occurrence number. Each hash function selects the few tagged k-mers
with the smallest hashes, and the signature stores a hash of them in text order. See Marçais
et al., "Locality-Sensitive Hashing for the Edit Distance" (2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, substring

from pagetide.llm.hashing import GOLDEN_GAMMA, extend, mix64
from pagetide.llm.texts import code_points, map_texts

_ENTRY_DTYPE = np.dtype(">u4")
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_SENTINEL_CODE_POINT = 0x110000
_RANKS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``entries`` hashes, each of ``selected`` k-mers of ``k`` code points."""

    k: int = 8
    selected: int = 2
    entries: int = 64
    seed: int = 0

    def signature(self, text: Column | str = "text") -> Column:
        """Return the signature of the full text, encoded as four bytes per entry.

        Identical texts have identical signatures, and null is treated as empty. A text with too
        few k-mers is padded, so it only matches exact duplicates.
        """
        return map_texts(self.sign, "binary", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching entries in two signatures, or null if either is null."""

        def entry_matches(start: Column) -> Column:
            width = _ENTRY_DTYPE.itemsize
            return substring(left, start, width) == substring(right, start, width)

        starts = lit(
            list(range(1, self.entries * _ENTRY_DTYPE.itemsize, _ENTRY_DTYPE.itemsize))
        )
        matches = aggregate(
            starts, lit(0), lambda acc, start: acc + entry_matches(start).cast("int")
        )
        return matches / self.entries

    def sign(self, texts: pa.Array) -> list[bytes]:
        """Compute the signatures for a batch of texts."""
        hash_seeds = mix64(np.arange(self.entries, dtype=np.uint64) + (self.seed << 32))
        # Multiplying by an odd number permutes the 32-bit integers.
        permutations = hash_seeds.astype(np.uint32) | 1
        return [
            self._sign(code_points(text), permutations) for text in texts.to_pylist()
        ]

    def _sign(self, chars: np.ndarray, permutations: np.ndarray) -> bytes:
        if (pad_length := self.k + self.selected - 1 - len(chars)) > 0:
            chars = np.pad(chars, (0, pad_length), constant_values=_SENTINEL_CODE_POINT)
        positions = np.arange(len(chars) - self.k + 1, dtype=np.uint64)
        symbols = chars.astype(np.uint64)
        kmer_hashes = GOLDEN_GAMMA
        for offset in range(self.k):
            kmer_hashes = extend(kmer_hashes, symbols[offset : offset + len(positions)])

        # Pack the hash (high 32 bits) with the position (low 32) so one sort groups duplicates.
        packed_kmers = np.sort(kmer_hashes & ~_LOW_32_BITS_MASK | positions)
        kmer_hashes = packed_kmers & ~_LOW_32_BITS_MASK
        run_starts = positions.copy()
        run_starts[1:] *= kmer_hashes[1:] != kmer_hashes[:-1]
        occurrence_hashes = mix64(
            kmer_hashes | positions - np.maximum.accumulate(run_starts)
        ).astype(np.uint32)

        selected_kmers = packed_kmers[self._least(occurrence_hashes, permutations)]
        in_text_order = np.take_along_axis(
            selected_kmers, np.argsort(selected_kmers & _LOW_32_BITS_MASK), axis=1
        )
        entry_hashes = GOLDEN_GAMMA
        for column in in_text_order.T:
            entry_hashes = extend(entry_hashes, column >> 32)
        return (entry_hashes >> 32).astype(_ENTRY_DTYPE).tobytes()

    def _least(self, hashes: np.ndarray, permutations: np.ndarray) -> np.ndarray:
        """Return the indices of the ``selected`` smallest hashes under each permutation."""
        indices = np.empty((len(permutations), self.selected), np.intp)
        batch_size = max(1, _RANKS_PER_BATCH // len(hashes))
        for start in range(0, len(permutations), batch_size):
            ranks = permutations[start : start + batch_size, None] * hashes
            for i in range(self.selected):
                indices[start : start + batch_size, i] = min_indices = ranks.argmin(
                    axis=1
                )
                ranks[np.arange(len(ranks)), min_indices] = _LOW_32_BITS_MASK
        return indices
