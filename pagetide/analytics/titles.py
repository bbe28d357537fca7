"""Page title analytics: recreated page detection and redirect resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    lag,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.operators.joins import skew_aware_join
from pagetide.operators.merges import latest_by_key
from pagetide.workspace import materialize, release, get_shuffle_partitions

_TITLE_KEY = ["domain", "page_title"]
# Hot keys are detected per hash bucket. This many buckets keeps collisions with hot keys rare.
_BUCKETS_PER_TASK = 256
# A redirect's comment contains its target in the form [[Title]].
_AFTER_LINK_OPEN_SQL = "substr(comment, nullif(instr(comment, '[['), 0) + 2)"
_REDIRECT_TARGET_SQL = (
    f"left({_AFTER_LINK_OPEN_SQL}, nullif(instr({_AFTER_LINK_OPEN_SQL}, ']]'), 0) - 1)"
)


def recreated_titles(events: DataFrame) -> DataFrame:
    """Find titles with multiple page ids on one domain, which suggests a page was deleted.

    Most titles have one id and are filtered out after one shuffle. ``events`` is scanned twice.
    """
    required_cols = (*_TITLE_KEY, "page_id")
    pages = filter_not_null(
        flatten_events(events, *required_cols, "user_name", "event_time"),
        *required_cols,
    )
    unsalted_id_count = "count_if(first_of_id AND NOT id_is_split)"
    salted_id_count = "count(DISTINCT IF(id_is_split, page_id, NULL))"
    return (
        _filter_recreated_candidates(pages)
        .groupBy(*_TITLE_KEY)
        .agg(
            *named_exprs(
                creations=f"{unsalted_id_count} + {salted_id_count}",
                creators="count(DISTINCT user_name)",
                first_created="min(event_time)",
                last_created="max(event_time)",
            )
        )
        .filter("creations > 1")
    )


def resolve_redirects(archive: DataFrame) -> DataFrame:
    """Resolve each redirect's final target, with status ``resolved``, ``loop`` or ``unknown``.

    Uses the latest record for each title. Most redirects resolve in a single join. The rest use
    pointer doubling, which takes about log2(longest chain length) iterations.
    """
    first_hops = materialize(_resolve_first_hops(archive))
    pending = first_hops.filter("status IS NULL")
    targets = pending.selectExpr("domain", "reached AS page_title").distinct()
    terminal_hops = first_hops.filter("status IS NOT NULL").join(
        targets, _TITLE_KEY, "left_semi"
    )
    # Filter out the terminal hops (hops = 1), which are already included in first_hops.
    multi_hop_paths = _resolve_redirect_chains(
        materialize(pending.unionByName(terminal_hops))
    ).filter("hops > 1")
    return (
        first_hops.filter("status IS NOT NULL")
        .unionByName(multi_hop_paths)
        .selectExpr(
            *_TITLE_KEY,
            "coalesce(status, 'loop') AS status",
            "IF(status = 'resolved', reached, NULL) AS final_title",
            "IF(status = 'resolved', int(hops), NULL) AS hops",
        )
    )


def _filter_recreated_candidates(pages: DataFrame) -> DataFrame:
    """Keep rows whose title has multiple page ids or may be too large for a single task.

    Hot titles are salted by page id, and their hot ids are salted again by row content and input
    partition. ``first_of_id`` flags one row per id, or one per id and salt if ``id_is_split``.
    """
    is_hot_title, is_hot_id = _build_hot_key_predicates(
        pages, _TITLE_KEY, [*_TITLE_KEY, "page_id"]
    )
    row_salt = F.hash("user_name", "event_time", spark_partition_id())
    salted_window = Window.partitionBy(*_TITLE_KEY, "title_salt", "id_salt")
    previous_id = lag("page_id").over(salted_window.orderBy("page_id"))
    return (
        pages.withColumn("title_salt", when(is_hot_title, F.hash("page_id")))
        .withColumn("id_salt", when(is_hot_title & is_hot_id, row_salt))
        .withColumn("first_of_id", ~previous_id.eqNullSafe(col("page_id")))
        .withColumn("ids_in_part", count_if("first_of_id").over(salted_window))
        .filter("ids_in_part > 1 OR title_salt IS NOT NULL")
        .selectExpr(*pages.columns, "first_of_id", "id_salt IS NOT NULL AS id_is_split")
    )


def _build_hot_key_predicates(df: DataFrame, *keys: Sequence[str]) -> list[Column]:
    """Build one predicate per key that matches its hot values, with a few false positives.

    A value is hot if it has more than half the average rows per task. For each key, fewer than
    two buckets per task can exceed that size, so only a short list of bucket ids is collected
    and no per-value counts are needed.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_exprs = [
        pmod(xxhash64(*key), num_partitions * _BUCKETS_PER_TASK) for key in keys
    ]
    bucket_counts = (
        df.select(explode(array(*bucket_exprs)).alias("bucket"))
        .groupBy("bucket")
        .count()
    )
    top_buckets = bucket_counts.orderBy(desc("count"), "bucket").take(
        2 * num_partitions * len(keys)
    )
    return [
        bucket_expr.isin([row.bucket for row in top_buckets])
        for bucket_expr in bucket_exprs
    ]


def _resolve_first_hops(archive: DataFrame) -> DataFrame:
    """Return each redirect's direct target as ``reached``; status is null if it also redirects."""
    versions = filter_not_null(
        flatten_events(
            archive, *_TITLE_KEY, "record_id", "page_is_redirect", "comment"
        ),
        *_TITLE_KEY,
    ).selectExpr(
        *_TITLE_KEY,
        "record_id",
        "page_is_redirect IS true AS redirects",
        f"IF(page_is_redirect, {_REDIRECT_TARGET_SQL}, NULL) AS reached",
    )
    pages = materialize(latest_by_key(versions, _TITLE_KEY, ["record_id"]))
    targets = pages.selectExpr(
        "domain", "page_title AS reached", "redirects AS goes_on"
    )
    return skew_aware_join(
        pages.filter("redirects"), targets, ["domain", "reached"], _TITLE_KEY
    ).selectExpr(
        *_TITLE_KEY,
        "reached",
        "1L AS hops",
        "CASE WHEN goes_on IS NULL THEN 'unknown' WHEN NOT goes_on THEN 'resolved' END AS status",
    )


def _resolve_redirect_chains(paths: DataFrame) -> DataFrame:
    """Apply pointer doubling until every path has a status or leads into a cycle.

    A chain too long to resolve in the current iteration has a shorter suffix that does resolve.
    So once an iteration makes no progress, all remaining paths lead into cycles.
    """
    previous_count = 0
    pending_count = paths.filter("status IS NULL").count()
    while pending_count not in (0, previous_count):
        previous_paths = paths
        paths = materialize(_double_paths(paths))
        release(previous_paths)
        previous_count = pending_count
        pending_count = paths.filter("status IS NULL").count()
    return paths


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-doubling step, extending each pending path by its current target's path."""
    source_paths = paths.selectExpr("*", "IF(status IS NULL, reached, NULL) AS via")
    target_paths = paths.selectExpr(
        "domain", "page_title AS via", "struct(reached, hops, status) AS onward"
    )
    return skew_aware_join(
        source_paths, target_paths, ["domain", "via"], _TITLE_KEY
    ).selectExpr(
        *_TITLE_KEY,
        "coalesce(onward.reached, reached) AS reached",
        "hops + coalesce(onward.hops, 0) AS hops",
        "coalesce(status, onward.status) AS status",
    )
