"""Text quality filters based on compression ratio.

Prose compresses to a narrow band of ratios that decreases with length. Text below the band is
repetitive, and text above it is encoded or random. Fixed-size chunks are also measured, since
the overall ratio of a long document can mask a low-quality section.

Corpus-independent limits have to be wide. ``fit_bands`` raises the lower bounds to fit a
specific corpus, which also detects text that is padded with markup or decoration.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import groupby
from statistics import median_low

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import xxhash64
from zstandard import ZstdCompressor

from pagetide.functions.aggregates import named_exprs
from pagetide.llm.texts import (
    as_bytes,
    iter_chunks,
    map_texts,
    counts_to_offsets,
    segment_sums,
    with_struct_fields,
)

_VERDICT_SCHEMA = (
    "compression_ratio double, repetitive_share double, incompressible_share double, "
    "rejected_as string"
)
_PROFILE_SCHEMA = "width bigint, length bigint, ratio double"
_STEPS_PER_DOUBLING = 4
_NEIGHBOUR_STEPS = 2


@dataclass(frozen=True)
class CompressionBands:
    """Accepted compression ratio ranges. ``limits`` applies to zstandard at ``level``.

    Each entry in ``limits`` is a length in bytes with the minimum and maximum ratio of compressed
    to uncompressed size. Bounds between two lengths are interpolated on a logarithmic scale.
    The defaults allow for multibyte scripts and stay below the ratio of base64.

    ``floors`` raises the minimum ratio by character width, in whole bytes per character. Each value
    lists (length, minimum ratio) pairs by ascending length and applies only within that range.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (1, 0.0, 16.0),
        (64, 0.45, 1.25),
        (256, 0.33, 1.00),
        (512, 0.27, 0.84),
        (1024, 0.22, 0.78),
        (2048, 0.18, 0.74),
        (8192, 0.14, 0.70),
        (65536, 0.10, 0.68),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_outside_share: float = 0.2
    floors: Mapping[int, Sequence[tuple[float, float]]] = field(default_factory=dict)

    def sides(
        self, lengths: np.ndarray, ratios: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the ratios below and above the band for their length and width."""
        interpolate = partial(np.interp, np.log(np.maximum(lengths, 1)))
        knots, lower, upper = zip(*sorted(self.limits))
        below = ratios < interpolate(np.log(knots), lower)
        above = ratios > interpolate(np.log(knots), upper)
        for width, floor in self.floors.items():
            knots, lower = zip(*floor)
            below |= (widths == width) & (
                ratios < interpolate(np.log(knots), lower, left=0, right=0)
            )
        return below, above


def fit_bands(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    num_stddevs: float = 3.5,
    min_margin: float = 0.08,
    min_texts: int = 10,
) -> CompressionBands:
    """Return ``bands`` with ``floors`` fitted to the distinct texts in ``docs``, without labels.

    Texts are bucketed by character width and log length. A bucket's floor is ``num_stddevs``
    standard deviations, and at least the fraction ``min_margin``, below its median ratio. The
    standard deviation is estimated above the median, where repetitive text cannot inflate it.

    Exact duplicates count once, and each floor is the median over neighbouring length buckets, so
    that many near-duplicates cannot skew it. Null and empty texts are excluded. Where buckets have
    fewer than ``min_texts`` texts, as with an empty table, only the fixed limits apply.
    """
    profile = map_texts(
        partial(_profile_texts, level=bands.level), _PROFILE_SCHEMA
    ).alias("profile")
    profiles = docs.filter("text != ''").select(
        xxhash64("text").alias("text_hash"), profile
    )
    # Rounding keeps ratio cardinality low, which bounds the state of the exact percentiles.
    bucketed = profiles.selectExpr(
        "text_hash",
        "profile.width",
        f"int(round({_STEPS_PER_DOUBLING} * log2(profile.length))) AS step",
        "round(profile.ratio, 3) AS ratio",
    )
    margin = f"greatest({num_stddevs} * (usual[1] - usual[0]), {min_margin} * usual[0])"
    # Safe to collect: four widths and texts of up to 2 GB give at most 500 buckets.
    buckets = (
        bucketed.distinct()
        .groupBy("width", "step")
        .agg(
            *named_exprs(
                texts="count(*)", usual="percentile(ratio, array(0.5, 0.8413))"
            )
        )
        .filter(f"texts >= {min_texts}")
        .selectExpr("width", "step", f"usual[0] - {margin} AS floor")
        .collect()
    )
    by_width = groupby(sorted(buckets), lambda row: row.width)
    floors = {
        width: _smooth_floors(list(width_buckets)) for width, width_buckets in by_width
    }
    return replace(
        bands, floors={width: floor for width, floor in floors.items() if floor}
    )


def apply_bands(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add ``rejected_as`` (null, ``repetitive``, ``incompressible`` or ``empty``) and its metrics.

    A text is rejected if its ``compression_ratio`` is outside its band, or if more than
    ``max_outside_share`` of its bytes are in out-of-band chunks, as reported by
    ``repetitive_share`` and ``incompressible_share``. Null and empty texts are ``empty`` and have
    a null ratio. Rows are evaluated independently, without a shuffle.
    """
    return with_struct_fields(
        docs, map_texts(partial(_classify_texts, bands=bands), _VERDICT_SCHEMA)
    )


def _smooth_floors(buckets: Sequence[Row]) -> list[tuple[float, float]]:
    """Return (length, rolling median floor) pairs, skipping buckets with too few neighbours."""
    floors = []
    for bucket in buckets:
        window_floors = [
            other.floor
            for other in buckets
            if abs(other.step - bucket.step) <= _NEIGHBOUR_STEPS
        ]
        if len(window_floors) > _NEIGHBOUR_STEPS:
            floors.append(
                (2 ** (bucket.step / _STEPS_PER_DOUBLING), median_low(window_floors))
            )
    return floors


def _measure_compression(
    buffers: Iterable[bytes], level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each buffer's length and its ratio of compressed to uncompressed size."""
    compress = ZstdCompressor(level).compress
    sizes = [(len(buffer), len(compress(buffer))) for buffer in buffers]
    uncompressed, compressed = np.array(sizes, np.int64).reshape(-1, 2).T
    return uncompressed, compressed / np.maximum(uncompressed, 1)


def _profile_texts(texts: pa.Array, level: int) -> dict:
    lengths, ratios = _measure_compression(as_bytes(texts), level)
    widths = np.rint(lengths / np.maximum(pc.utf8_length(texts).to_numpy(), 1)).astype(
        np.int64
    )
    return {"width": widths, "length": lengths, "ratio": ratios}


def _classify_texts(texts: pa.Array, bands: CompressionBands) -> dict:
    widths, lengths, ratios = _profile_texts(texts, bands.level).values()
    below, above = bands.sides(lengths, ratios, widths)

    chunks = (
        chunk
        for text in as_bytes(texts)
        for chunk in iter_chunks(text, bands.chunk_bytes)
    )
    chunk_lengths, chunk_ratios = _measure_compression(chunks, bands.level)
    chunk_counts = -(-lengths // bands.chunk_bytes)
    repetitive, incompressible = (
        segment_sums(chunk_lengths * outlier_mask, counts_to_offsets(chunk_counts))
        / np.maximum(lengths, 1)
        for outlier_mask in bands.sides(
            chunk_lengths, chunk_ratios, np.repeat(widths, chunk_counts)
        )
    )
    exceeds_max_share = repetitive + incompressible > bands.max_outside_share
    rejection_reasons = np.select(
        [
            lengths == 0,
            below,
            above,
            exceeds_max_share & (repetitive >= incompressible),
            exceeds_max_share,
        ],
        ["empty", "repetitive", "incompressible", "repetitive", "incompressible"],
        None,
    )
    return {
        "compression_ratio": pa.array(ratios, mask=lengths == 0),
        "repetitive_share": repetitive,
        "incompressible_share": incompressible,
        "rejected_as": rejection_reasons,
    }
