"""Flattened views of the statistics tables for run validation and reporting."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.functions.aggregates import named_exprs
from pagetide.statistics.tables import BOT_PAGES, HOURLY_PAGES, STATISTICS, Statistic
from pagetide.statistics.windows import window_bounds


def list_entries(spark: SparkSession, location: str) -> DataFrame:
    """Return each array entry of the three tables with its position, domain or user, and count."""

    def explode_entries(statistic: Statistic) -> DataFrame:
        explode_expr = f"posexplode({statistic.entries}) AS (place, entry)"
        exploded = statistic.read(spark, location).selectExpr("*", explode_expr)
        return exploded.selectExpr(
            f"'{statistic.name}' AS table_name",
            "time_start",
            "time_end",
            "place + 1 AS list_position",
            f"entry.{statistic.subject}",
            f"entry.{statistic.count} AS pages",
        )

    return _union_by_name(map(explode_entries, STATISTICS)).selectExpr(
        "* EXCEPT (pages)", "pages"
    )


def row_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the window start, entry count and page total for each row of the three tables."""

    def compute_totals(statistic: Statistic) -> DataFrame:
        counts_expr = f"{statistic.entries}.{statistic.count}"
        return statistic.read(spark, location).selectExpr(
            f"'{statistic.name}' AS table_name",
            "time_start",
            "window_start",
            f"size({counts_expr}) AS entries",
            f"aggregate({counts_expr}, 0L, (total, pages) -> total + coalesce(pages, 0)) AS pages",
        )

    return _union_by_name(map(compute_totals, STATISTICS))


def domain_report(pages: DataFrame, location: str, as_of: datetime) -> DataFrame:
    """Return each domain's row count in ``pages`` and its statistics for the run at ``as_of``."""
    start, end = window_bounds(as_of)
    window_start = col("window_start")
    hourly_stats = HOURLY_PAGES.read(pages.sparkSession, location).filter(
        (window_start >= start) & (window_start < end)
    )
    bot_stats = BOT_PAGES.read(pages.sparkSession, location).filter(
        window_start == start
    )
    dfs = [
        pages.selectExpr("domain", "1 AS number_of_pages"),
        hourly_stats.selectExpr("inline(statistics)"),
        bot_stats.selectExpr("inline(statistics)"),
    ]
    count_cols = ("number_of_pages", "created_pages", "created_by_bots")
    return (
        _union_by_name(dfs)
        .groupBy("domain")
        .agg(*named_exprs(**{name: f"coalesce(sum({name}), 0)" for name in count_cols}))
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
