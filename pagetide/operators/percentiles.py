"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pagetide.functions.aggregates import named_exprs

# Buckets per factor of e. All 64-bit integers fall into fewer than 23,000 buckets.
_BAND_RESOLUTION = 256


def exact_percentiles(
    histogram: DataFrame, group_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per non-null ``group_col`` value, with a column for each of ``percentiles``.

    ``histogram`` has one row per group and distinct integer ``value``, with its count in
    ``occurrences``. Percentile p of n values is the value at rank ceil(p * n / 100).

    Values are counted in narrow logarithmic buckets (``band``). Cumulative counts identify the
    buckets that contain a target rank, and only the values in those buckets are sorted.
    """
    bucket_sql = (
        f"int(signum(value) * log1p(abs(double(value))) * {_BAND_RESOLUTION}) AS band"
    )
    bucketed = histogram.selectExpr("*", bucket_sql)
    bucket_counts = (
        bucketed.groupBy(group_col, "band")
        .agg(*named_exprs(size="sum(occurrences)"))
        .selectExpr(
            "*",
            f"sum(size) OVER (PARTITION BY {group_col}) AS total",
            f"sum(size) OVER (PARTITION BY {group_col} ORDER BY band) - size AS below",
        )
    )
    target_ranks = {
        name: f"(total * {percentile} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    has_target_rank = " OR ".join(
        f"{rank} - below BETWEEN 1 AND size" for rank in target_ranks.values()
    )
    bucket_window = f"PARTITION BY {group_col}, band ORDER BY value"
    candidates = bucketed.join(
        bucket_counts.filter(has_target_rank), [group_col, "band"]
    ).selectExpr("*", f"below + sum(occurrences) OVER ({bucket_window}) AS last_place")
    percentile_exprs = {
        name: f"min(IF(last_place >= {rank}, value, NULL))"
        for name, rank in target_ranks.items()
    }
    return candidates.groupBy(group_col).agg(*named_exprs(**percentile_exprs))
