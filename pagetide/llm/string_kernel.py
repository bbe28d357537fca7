"""A subsequence string kernel and its Nyström approximation using landmark strings.

Two strings are similar if they share subsequences. A subsequence need not be contiguous, but each
skipped character lowers its weight, so an inserted character only weakens a match.
See Lodhi et al., "Text Classification using String Kernels" (2002). Subsequences with large gaps
are pruned, as in Seewald and Kleedorfer, "Lambda Pruning" (2007).

Subsequences are enumerated and hashed rather than counted by dynamic programming. A model with
any number of landmarks can then be collapsed into one weight per subsequence, so scoring a
string does not require comparing it with each landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from pagetide.llm.hashing import mix64

BUCKET_BITS = 20
_CELLS_PER_BATCH = 1 << 17
_EIGENVALUE_FLOOR = 1e-4


class _SubsequenceBlock(NamedTuple):
    """Row indices of equal-length strings, with a bucket column and a weight per subsequence."""

    rows: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray


class SubsequenceKernel:
    """A normalized kernel over subsequences of the given ``lengths``.

    Each skipped character multiplies the weight by ``decay``, and at most ``max_gap`` characters
    may be skipped. Inputs are NumPy string arrays, and the strings should be short.
    """

    def __init__(
        self, lengths: tuple[int, ...] = (3, 4), decay: float = 0.7, max_gap: int = 3
    ):
        self.lengths = lengths
        self.decay = decay
        self.max_gap = max_gap
        self._patterns: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def norms(self, strings: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each string's subsequence weights, or 1 if it has none."""
        norms = np.ones(len(strings))
        for rows, buckets, weights in self.blocks(strings):
            order = np.argsort(buckets)
            is_run_start = (
                np.diff(np.take_along_axis(buckets, order, axis=1), prepend=-1) != 0
            )
            starts = np.flatnonzero(is_run_start)
            sums = np.add.reduceat(weights[order].ravel(), starts, dtype=np.float64)
            norms[rows] = np.sqrt(np.bincount(starts // len(weights), sums**2))
        return norms

    def project(
        self, strings: np.ndarray, table: np.ndarray, floor: float = 0.0
    ) -> np.ndarray:
        """Return each normalized vector's dot product with ``table``, clipped below at ``floor``.

        Exact norms are expensive, but assuming no repeated subsequences gives a lower bound. For
        most strings, that bound is enough to show that the score cannot exceed a positive floor.
        """
        sums = np.zeros(len(strings))
        min_norms = np.ones(len(strings))
        for rows, buckets, weights in self.blocks(strings):
            sums[rows] = np.einsum("ij,j->i", table.take(buckets), weights)
            min_norms[rows] = np.linalg.norm(weights)
        candidates = np.flatnonzero((floor < 0) | (sums > floor * min_norms))
        result = np.full(len(strings), floor)
        result[candidates] = np.maximum(
            floor, sums[candidates] / self.norms(strings[candidates])
        )
        return result

    def blocks(self, strings: np.ndarray) -> Iterator[_SubsequenceBlock]:
        """Yield hashed subsequences in blocks of bounded size, skipping strings that have none."""
        code_points = (
            np.ascontiguousarray(strings).view("<u4").reshape(-1, strings.itemsize // 4)
        )
        sizes = np.strings.str_len(strings)
        for size in np.unique(sizes[sizes >= min(self.lengths)]):
            positions, weights = self._pattern(int(size))
            same_size_rows = np.flatnonzero(sizes == size)
            batch_size = max(1, _CELLS_PER_BATCH // len(weights))
            for rows in np.split(
                same_size_rows, range(batch_size, len(same_size_rows), batch_size)
            ):
                yield _SubsequenceBlock(
                    rows, _tabulation_hash(code_points[rows, :size], positions), weights
                )

    def _pattern(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return subsequence positions (padded with ``size``) and weights for a string length."""
        if size not in self._patterns:
            candidates = (
                positions
                for n in self.lengths
                for positions in combinations(range(size), n)
            )
            gaps = {
                positions: positions[-1] - positions[0] + 1 - len(positions)
                for positions in candidates
            }
            valid = [
                positions for positions, gap in gaps.items() if gap <= self.max_gap
            ]
            padded = [
                positions + (size,) * (max(self.lengths) - len(positions))
                for positions in valid
            ]
            weights = [self.decay ** gaps[positions] for positions in valid]
            self._patterns[size] = np.array(padded).T, np.array(weights, np.float32)
        return self._patterns[size]


class Nystroem:
    """A feature map whose dot products approximate the kernel and are exact among ``landmarks``.

    See Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines" (2001).
    """

    def __init__(self, kernel: SubsequenceKernel, landmarks: np.ndarray):
        self._kernel = kernel
        blocks = list(kernel.blocks(landmarks))
        self._used = np.unique(
            np.concatenate([block.buckets.ravel() for block in blocks])
        )
        # Subsequences that appear in no landmark map to a trailing row of zeros.
        self._row_of = np.full(1 << BUCKET_BITS, len(self._used), np.int32)
        self._row_of[self._used] = np.arange(len(self._used))
        self._vectors = np.zeros((len(self._used) + 1, len(landmarks)), np.float32)
        for rows, buckets, weights in blocks:
            broadcast_weights = np.broadcast_to(weights, buckets.shape)
            np.add.at(
                self._vectors, (self._row_of[buckets], rows[:, None]), broadcast_weights
            )
        self._vectors /= kernel.norms(landmarks)
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(landmarks))
        above_floor = eigenvalues > _EIGENVALUE_FLOOR
        self._whitening = eigenvectors[:, above_floor] / np.sqrt(
            eigenvalues[above_floor]
        )

    def similarities(self, strings: np.ndarray) -> np.ndarray:
        """Compute the kernel between each string and each landmark."""
        sums = np.zeros((len(strings), self._vectors.shape[1]))
        for rows, buckets, weights in self._kernel.blocks(strings):
            for row, vector_rows in zip(rows, self._row_of[buckets]):
                in_landmarks = vector_rows < len(self._used)
                sums[row] = (
                    weights[in_landmarks] @ self._vectors[vector_rows[in_landmarks]]
                )
        return sums / self._kernel.norms(strings)[:, None]

    def features(self, strings: np.ndarray) -> np.ndarray:
        """Return a feature matrix with one row per string."""
        return self.similarities(strings) @ self._whitening

    def fold(self, weights: np.ndarray) -> np.ndarray:
        """Build the lookup table for which the kernel's ``project`` is ``features @ weights``."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self._used] = self._vectors[:-1] @ (self._whitening @ weights).astype(
            np.float32
        )
        return table


def _tabulation_hash(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each subsequence by XORing a random code for each (character, index) pair in it."""
    buckets = np.zeros((positions.shape[1], len(code_points)), np.int32)
    codes = np.zeros((code_points.shape[1] + 1, len(code_points)), np.int32)
    for index, char_positions in enumerate(positions):
        codes[:-1] = mix64(code_points.T.astype(np.uint64) << 8 | index) >> (
            64 - BUCKET_BITS
        )
        buckets ^= codes[char_positions]
    return np.ascontiguousarray(buckets.T)
