"""Skew-aware joins that broadcast when size estimates allow and salt hot keys otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pagetide.workspace import materialize, get_shuffle_partitions

_SALT_COL = "_salt"
# Both values are fractions of the average task load.
# The load per salt is kept small because several salts may hash to the same partition.
_HOT_KEY_LOAD_THRESHOLD = 0.5
_TARGET_LOAD_PER_SALT = 0.125


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold.

    The estimate is based on the size of the underlying files or cached blocks, and assumes
    that filters and aggregations remove no rows.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_for_size_stats(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get accurate size statistics, unless it can already be broadcast.

    Spark estimates an aggregate of a large table to be large too. Materializing it exposes the
    actual size, so a small result can be broadcast without shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df)


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has few rows per join key.

    A small ``lookup_df`` is broadcast. Otherwise the hot keys in ``df`` are salted by hashing the
    ``spread_by`` columns. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if fits_broadcast(df):
        return df.join(prune_to_batch_keys(lookup_df, df, on), list(on), how)
    salted_df, replicated_df = _salt_hot_keys(df, lookup_df, on, spread_by)
    return salted_df.join(replicated_df, [*on, _SALT_COL], how).drop(_SALT_COL)


def skew_aware_chunked_join(
    df: DataFrame,
    chunks: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    agg_expr: Column,
    chunk_size: Column,
) -> DataFrame:
    """Left join ``df`` to large lookup values built by aggregating ``chunks`` with ``agg_expr``.

    Works like ``skew_aware_join``, but a key's load is its row count times its total
    ``chunk_size``. Chunks are replicated across salts before aggregation, so no single task has
    to write every copy of a large value to the shuffle.
    """
    if fits_broadcast(chunks):
        return skew_aware_join(
            df,
            materialize_for_size_stats(chunks.groupBy(*on).agg(agg_expr)),
            on,
            spread_by,
        )
    salted_df, replicated_df = _salt_hot_keys(
        df, materialize(chunks), on, spread_by, chunk_size
    )
    return salted_df.join(
        replicated_df.groupBy(*on, _SALT_COL).agg(agg_expr), [*on, _SALT_COL], "left"
    ).drop(_SALT_COL)


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter ``table`` to the keys in ``batch`` when a broadcast semi join can do so.

    Call this before aggregating ``table`` or joining it to ``batch``. With a small batch, a large
    table is then scanned but not shuffled. In all other cases ``table`` is returned unchanged.
    """
    batch_keys = batch.select(*key_cols)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys), list(key_cols), "left_semi")


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    lookup_row_size: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column to both sides; including it in the join key mitigates skew.

    The load of each key is measured first. Hot keys get salts in proportion to their load, and
    their lookup rows are replicated once per salt. All other keys use salt 0.
    """
    # Cast to string so equal keys hash the same even if their types differ between the two sides.
    key_hash = xxhash64(*(col(name).cast("string") for name in on)).alias("key")
    key_loads = df.groupBy(key_hash).agg(
        count("*").alias("asked"), count("*").alias("load")
    )
    if lookup_row_size is not None:
        lookup_sizes = lookup_df.groupBy(key_hash).agg(
            F.sum(lookup_row_size).cast("double").alias("size")
        )
        key_loads = key_loads.join(lookup_sizes, "key", "left").selectExpr(
            "key", "asked", "asked * (1 + coalesce(size, 0)) AS load"
        )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    relative_load = (
        col("load") * num_partitions / key_loads.select(F.sum("load")).scalar()
    )
    # Relative loads sum to num_partitions, so at most 2 * num_partitions keys are hot.
    hot_keys = key_loads.withColumn("load", relative_load).filter(
        f"load > {_HOT_KEY_LOAD_THRESHOLD} AND asked > 1"
    )
    salt_exponent = expr(f"ceil(log2(least(asked, load / {_TARGET_LOAD_PER_SALT})))")
    num_salts = lit(1)
    for exponent, hashes in (
        hot_keys.groupBy(salt_exponent).agg(collect_list("key")).collect()
    ):
        num_salts = when(key_hash.isin(hashes), 2**exponent).otherwise(num_salts)
    return (
        df.withColumn(_SALT_COL, pmod(F.hash(*spread_by), num_salts)),
        lookup_df.withColumn(_SALT_COL, explode(sequence(lit(0), num_salts - 1))),
    )
