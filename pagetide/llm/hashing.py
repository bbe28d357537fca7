"""Fast integer hashes for NumPy arrays, deterministic across machines and runs."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a uint64 bijection in which every bit affects all others."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def extend(hashes: np.ndarray | np.uint64, symbols: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more symbol. The high bits are the best mixed."""
    return (hashes ^ symbols) * GOLDEN_GAMMA
