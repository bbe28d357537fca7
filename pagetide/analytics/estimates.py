"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, inline, pmod, spark_partition_id, xxhash64

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import utc_date
from pagetide.sources.table import Table, TableSpec
from pagetide.statistics.creators import TOP_USERS, top_users_order
from pagetide.statistics.windows import SLOT_COLUMNS, Windows, with_slot

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 4096
# Every scan task emits a partial sketch for a large group. Sharding spreads the merge over tasks.
_SHARDS = 64
# With users hash-sharded, this bounds each count's error to about 0.01% of all events.
_COUNTERS_PER_SHARD = 750

CREATOR_SKETCHES = TableSpec(
    "creator_sketches",
    {"domain": "string", "event_date": "date", "sketch": "binary"},
    ("domain", "event_date"),
    lambda df, key: df.groupBy(*key).agg(*named_exprs(sketch="hll_union_agg(sketch)")),
)


def update_creator_sketches(events: DataFrame, location: str) -> Table:
    """Upsert HLL sketches of the creator names in ``events`` into ``CREATOR_SKETCHES``.

    Sketch merges are idempotent, so events can be batched arbitrarily and safely replayed.
    """
    columns = ("domain", "event_time", "user_name")
    sketches = (
        filter_not_null(flatten_events(events, *columns), *columns).groupBy(
            "domain", utc_date("event_time").alias("event_date")
        )
        # Hash the name first because the sketch ignores empty strings.
        .agg(*named_exprs(sketch=_hll_sketch_sql("xxhash64(user_name)")))
    )
    table = CREATOR_SKETCHES.create(events.sparkSession, location)
    table.upsert(sketches)
    return table


def estimate_distinct_creators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct creators over a cube of domain and date. Null keys mark totals."""
    return sketches.cube("domain", "event_date").agg(
        *named_exprs(creators=_hll_estimate_sql("sketch"))
    )


def estimate_creators_per_window(
    events: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Estimate distinct users and bots per window by merging hourly sketches."""
    pages = filter_not_null(
        flatten_events(events, "event_time", "user_id", "is_bot"), "user_id"
    )
    slot_sketches = (
        with_slot(windows.covered(pages))
        .groupBy(*SLOT_COLUMNS)
        .agg(
            *named_exprs(
                everyone=_hll_sketch_sql("user_id"),
                bots=_hll_sketch_sql("IF(is_bot, user_id, NULL)"),
            )
        )
    )
    return windows.with_bounds(
        windows.spread(slot_sketches)
        .groupBy("start_hour")
        .agg(
            *named_exprs(
                creators=_hll_estimate_sql("everyone"),
                bot_creators=_hll_estimate_sql("bots"),
            )
        )
    )


def find_heavy_hitters(events: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the approximate all-time top ``k`` users with their exact page counts.

    Frequent-items sketches select candidates without counting every user, and a second scan
    counts only those candidates. Users whose counts are too close for the sketches to
    distinguish are selected arbitrarily.
    """
    pages = filter_not_null(flatten_events(events, "user_id"), "user_id")
    top_k_sql = f"approx_top_k(user_id, {k}, {max(k, _COUNTERS_PER_SHARD)})"
    shard_top_k = pages.groupBy(pmod(xxhash64("user_id"), _SHARDS)).agg(
        *named_exprs(top=top_k_sql)
    )
    candidate_ids = [
        row.item
        for row in shard_top_k.select(inline("top")).orderBy(desc("count")).take(k)
    ]
    while len(candidate_ids) < k:
        extra_rows = pages.filter(~col("user_id").isin(candidate_ids)).take(
            k - len(candidate_ids)
        )
        if not extra_rows:
            break
        candidate_ids += {row.user_id for row in extra_rows}
    return (
        pages.filter(col("user_id").isin(candidate_ids))
        .groupBy("user_id")
        .agg(*named_exprs(number_of_pages="count(*)"))
        .orderBy(*top_users_order())
        .limit(k)
    )


def estimate_page_size_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 page size per domain, separately for bots and non-bots."""
    pages = filter_not_null(
        flatten_events(events, "domain", "rev_len", "is_bot"), "domain", "rev_len"
    )
    sketch_sql = f"kll_sketch_agg_bigint(rev_len, {_QUANTILE_SKETCH_SIZE})"
    quantiles_sql = "kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(sketch), array(0.5D, 0.9D, 0.99D))"
    return (
        pages.withColumn("shard", spark_partition_id() % _SHARDS)
        .groupBy("domain", *named_exprs(by_bot="is_bot IS true"), "shard")
        .agg(*named_exprs(pages="count(*)", sketch=sketch_sql))
        .groupBy("domain", "by_bot")
        .agg(*named_exprs(created_pages="sum(pages)", sizes=quantiles_sql))
        .selectExpr(
            "* EXCEPT (sizes)",
            "sizes[0] AS p50_bytes",
            "sizes[1] AS p90_bytes",
            "sizes[2] AS p99_bytes",
        )
    )


def _hll_sketch_sql(value_expr: str) -> str:
    return f"hll_sketch_agg({value_expr}, {_HLL_LG_CONFIG_K})"


def _hll_estimate_sql(sketch_col: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_col}))"
