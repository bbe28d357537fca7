"""Bounded, deterministic corpus sampling for model training.

Rows are sampled by a hash of their id using only the narrow columns, and texts are fetched
afterwards. A sample has at most ``max_rows`` texts of at most ``max_chars`` characters, regardless
of corpus size. Longer texts are cut to one excerpt at an offset derived from the text's hash.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, map_from_arrays

from pagetide.functions.aggregates import named_exprs
from pagetide.operators.ranking import top_k_per_group
from pagetide.workspace import cached


class TrainingSample(NamedTuple):
    """Texts, labels, and sample weights that correct for stratification and average to 1."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


class Fold(NamedTuple):
    """The documents where the CRC-32 of the id, as a string, modulo ``of`` equals ``remainder``."""

    remainder: int
    of: int

    def holds(self) -> Column:
        """Return a predicate for whether ``doc_id`` is in this fold; false for null ids."""
        return expr(f"crc32(binary(string(doc_id))) % {self.of} <=> {self.remainder}")


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> TrainingSample:
    """Draw a stratified sample of labelled ``docs``, with an equal quota for each ``label``.

    Null ids, labels and texts are dropped, as are ids with conflicting labels. Repeated ids are
    deduplicated by keeping the excerpt that sorts first.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(*named_exprs(label="min(label)", other="max(label)"))
        .filter("label = other")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label", _uniform_id_hash())
    )
    with cached(consistent_labels) as candidates:
        label_counts = (
            candidates.groupBy("label").count().orderBy(desc("count"), "label")
        )
        totals = dict(label_counts.limit(max_rows).collect())
        if not totals:
            return TrainingSample([], np.zeros(0), np.zeros(0))
        quota = max_rows // len(totals)
        totals_map = map_from_arrays(lit(list(totals)), lit(list(totals.values())))
        oversampled = candidates.filter(
            col("ticket") * totals_map[col("label")] < _oversampled_quota(quota)
        )
        sampled_ids = broadcast(
            top_k_per_group(oversampled, ["label"], ["ticket", "doc_id"], quota)
        )
        rows = (
            docs.select("doc_id", "text")
            .filter("text IS NOT NULL")
            .join(sampled_ids, "doc_id")
            .groupBy("ticket", "doc_id", "label")
            .agg(F.min(_extract_excerpt(max_chars)).alias("text"))
            .collect()
        )
    rows.sort()
    sample_counts = Counter(row.label for row in rows)
    sampling_rate = len(rows) / max(1, sum(totals[label] for label in sample_counts))
    return TrainingSample(
        [row.text for row in rows],
        np.array([row.label for row in rows]),
        np.array(
            [
                sampling_rate * totals[row.label] / sample_counts[row.label]
                for row in rows
            ]
        ),
    )


def sample_texts(docs: DataFrame, max_rows: int, max_chars: int = 2000) -> list[str]:
    """Sample texts from ``docs`` like ``sample_labelled``, but without stratifying by label."""
    oversampled = docs.filter(
        _uniform_id_hash() * docs.count() < _oversampled_quota(max_rows)
    )
    excerpts = oversampled.filter("text IS NOT NULL").select(
        _uniform_id_hash(), _extract_excerpt(max_chars).alias("text")
    )
    deduplicated = excerpts.groupBy("ticket").agg(*named_exprs(text="min(text)"))
    return [
        row.text for row in deduplicated.orderBy("ticket").limit(max_rows).collect()
    ]


def _uniform_id_hash() -> Column:
    """Hash ``doc_id`` to a uniformly distributed value in [0, 1)."""
    return expr(f"pmod(xxhash64('sample', doc_id), {2**53}) / {2**53}").alias("ticket")


def _oversampled_quota(quota: int) -> float:
    """Return the expected sample size needed to get at least ``quota`` rows with high probability."""
    return quota + 5 * quota**0.5 + 10


def _extract_excerpt(max_chars: int) -> Column:
    start = f"1 + pmod(xxhash64(text), greatest(length(text) - {max_chars}, 0) + 1)"
    return expr(f"make_valid_utf8(substr(text, int({start}), {max_chars}))")
