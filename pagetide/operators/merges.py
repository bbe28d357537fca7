"""Upsert strategies that merge multiple writes to the same key.

Each merge function takes a DataFrame and its key columns. Merges are idempotent, so the same
function can be used within a batch, across batches and for compaction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pagetide.functions.aggregates import latest_non_null_entry, latest_non_null

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

# Sequence number of the table write that produced a row; later writes have higher numbers.
WRITE_NUMBER_COL = "write_number"


def latest_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    skip_nulls: bool = False,
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, dropping the ordering columns.

    With ``skip_nulls``, each column keeps its latest non-null value instead. Uses an aggregation
    rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    grouped = rows.groupBy(*key)
    if skip_nulls:
        return grouped.agg(
            *(latest_non_null(name, order_by).alias(name) for name in value_cols)
        )
    latest_row = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS winner"
    )
    return grouped.agg(latest_row).select(*key, "winner.*")


def newest_row(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the entire row from each key's latest write, including nulls."""
    return latest_by_key(rows, key, [WRITE_NUMBER_COL])


def newest_group(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each key, keep all rows from the latest write that contains that key."""
    latest_writes = rows.groupBy(*key).agg(
        F.max(WRITE_NUMBER_COL).alias(WRITE_NUMBER_COL)
    )
    return rows.join(latest_writes, [*key, WRITE_NUMBER_COL], "left_semi")


def summed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum each value column per key across writes. A sum is null if all its inputs are null."""
    value_cols = (name for name in rows.columns if name not in (*key, WRITE_NUMBER_COL))
    return rows.groupBy(*key).agg(*(F.sum(name).alias(name) for name in value_cols))


def version_column(column: str) -> str:
    """Return the name of the version column that orders writes to ``column``."""
    return f"{column}_version"


def latest_known_values(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep each column's non-null value with the highest version; nulls never overwrite.

    Columns are merged independently, so each has a ``version_column``. Null versions sort first.
    Versions are retained so that late-arriving rows are still merged in the correct order.
    """
    value_cols = [name for name in rows.columns if version_column(name) in rows.columns]
    latest_entries = (
        latest_non_null_entry(name, [version_column(name)]).alias(name)
        for name in value_cols
    )
    return (
        rows.groupBy(*key)
        .agg(*latest_entries)
        .selectExpr(
            *key,
            *(f"{name}.value AS {name}" for name in value_cols),
            *(f"{name}.{version_column(name)}" for name in value_cols),
        )
    )
