"""The offsets that the topic has lost."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import floor_divide
from pagetide.sources.topic import get_max_offsets


def find_offset_gaps(records: DataFrame, chunk_offsets: int = 1 << 16) -> DataFrame:
    """Each run of absent offsets between two records of a partition, with the times around it.

    No task sorts a whole partition. Gaps are sought within chunks of ``chunk_offsets``, and
    between the last and first records of neighbouring chunks.
    """
    chunked = records.select(
        "record_partition",
        floor_divide("record_offset", chunk_offsets).alias("chunk"),
        *named_exprs(record="struct(record_offset, ingest_ts)"),
    )
    within = chunked.selectExpr(
        "record_partition",
        "lag(record) OVER (PARTITION BY record_partition, chunk ORDER BY record.record_offset)"
        " AS below",
        "record AS above",
    )
    between = (
        chunked.groupBy("record_partition", "chunk")
        .agg(
            *named_exprs(
                lowest=_min_max_record_sql("min"), highest=_min_max_record_sql("max")
            )
        )
        .selectExpr(
            "record_partition",
            "lag(highest) OVER (PARTITION BY record_partition ORDER BY chunk) AS below",
            "lowest AS above",
        )
    )
    return (
        within.unionByName(between)
        .filter("below.record_offset + 1 < above.record_offset")
        .selectExpr(
            "record_partition",
            "below.record_offset + 1 AS first_missing",
            "above.record_offset - 1 AS last_missing",
            "above.record_offset - below.record_offset - 1 AS missing",
            "below.ingest_ts AS before_ts",
            "above.ingest_ts AS after_ts",
        )
    )


def count_offset_anomalies(
    records: DataFrame, earlier: DataFrame | None = None
) -> tuple[int, int]:
    """How many offsets are absent between the records of all partitions, and how many repeat.

    Records that were appended to ``earlier`` ones must also go on where their partition ended:
    offsets that they pass over are absent, and those that they go back by repeat. Faults among
    the earlier records do not count.
    """
    partitions = records.groupBy("record_partition").agg(
        *named_exprs(
            lowest="min(record_offset)",
            absent="max(record_offset) - min(record_offset) + 1 - count(DISTINCT record_offset)",
            repeated="count(*) - count(DISTINCT record_offset)",
        )
    )
    rows = partitions.collect()
    firsts = {
        row.record_partition: row.lowest for row in rows if row.lowest is not None
    }
    jumps = (
        _get_boundary_offset_deltas(earlier, firsts)
        if earlier is not None and firsts
        else []
    )
    return (
        sum(row.absent or 0 for row in rows) + sum(jump for jump in jumps if jump > 0),
        sum(row.repeated for row in rows) + sum(-jump for jump in jumps if jump < 0),
    )


def _get_boundary_offset_deltas(
    earlier: DataFrame, firsts: Mapping[int, int]
) -> list[int]:
    """By how much each partition's first offset is past the one that was due after ``earlier``."""
    continued = earlier.filter(col("record_partition").isin(list(firsts)))
    # The bound lets Parquet skip old records. It hides a partition's end only if a gap follows.
    lasts = get_max_offsets(
        continued.filter(col("record_offset") >= min(firsts.values()) - 1)
    )
    if len(lasts) < len(firsts):
        lasts = get_max_offsets(continued)
    return [firsts[partition] - last - 1 for partition, last in lasts.items()]


def _min_max_record_sql(extreme: str) -> str:
    """The ``min`` or ``max`` record, from fixed-size parts so that it is a hash aggregate."""
    return f"""struct({extreme}(record.record_offset) AS record_offset,
                      {extreme}_by(record.ingest_ts, record.record_offset) AS ingest_ts)"""
