"""Rank rows within groups without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import floor_divide
from pagetide.operators.joins import materialize_for_size_stats
from pagetide.workspace import materialize

SortOrder = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``list_position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per
    group, provided that ``k`` is within ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("list_position", row_number).filter(f"list_position <= {k}")


def add_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``list_position``, a 1-based bigint row number within each non-null group.

    A global sort range-partitions the rows evenly, so a large group spans many partitions. A row's
    number is its position in its partition plus the group's row count in earlier partitions. The
    sort is materialized because recomputing it could change the partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = sorted_df.groupBy(*group_cols, "_slice").agg(
        *named_exprs(_size="count(*)", _last="max(_place)")
    )
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = partition_stats.select(
        *group_cols, "_slice", (running_count - col("_last")).alias("_shift")
    )
    return sorted_df.join(
        materialize_for_size_stats(offsets), [*group_cols, "_slice"]
    ).selectExpr(*df.columns, "_place + _shift AS list_position")


def add_row_numbers_by_id(
    df: DataFrame, group_col: str, id_col: str, chunk_ids: int = 1 << 16
) -> DataFrame:
    """Number rows like ``add_row_numbers``, ordered by a unique integer id, without materializing.

    Id ranges of width ``chunk_ids`` replace the sort partitions. ``df`` is read twice, so cache it.
    """
    chunked_df = df.withColumn("_chunk", floor_divide(id_col, chunk_ids))
    offset_sql = f"sum(count) OVER (PARTITION BY {group_col} ORDER BY _chunk) - count AS _earlier"
    offsets = (
        chunked_df.groupBy(group_col, "_chunk")
        .count()
        .selectExpr(group_col, "_chunk", offset_sql)
    )
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {group_col}, _chunk ORDER BY {id_col})"
    )
    return chunked_df.join(offsets, [group_col, "_chunk"]).selectExpr(
        *df.columns, f"_earlier + {row_number_sql} AS list_position"
    )
