"""Zstandard dictionaries, serialized as bytes so they can be stored and sent to tasks."""

from __future__ import annotations

import zstandard


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a compression dictionary of at most ``max_bytes`` bytes on ``samples``.

    Training fails with too few samples, in which case the raw samples are used as the dictionary.
    """
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Prepend a zero byte so the samples cannot be mistaken for a trained dictionary's header.
        return (b"\0" + b"".join(samples))[:max_bytes]


def load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """Load the output of ``train_dictionary`` for use by compressors and decompressors."""
    return zstandard.ZstdCompressionDict(content)
