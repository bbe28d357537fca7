"""Job utilities: shared scratch folders, materialization, caching and concurrent writes."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pagetide.sources.folders import ScratchFolder

_MATERIALIZED: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave it unset: a temporary folder on one machine of a cluster
    would be invisible to the others.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pagetide-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Return the path of a new folder under the shared root that lasts until the application exits."""
    return ScratchFolder(spark, get_shared_root(spark)).path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in a scratch folder and read them back.

    The result has no lineage, survives executor loss, and has size statistics that Spark
    can use to choose a join strategy.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_shared_root(spark))
    rows.write.parquet(folder.path, mode="append", partitionBy=list(partition_by))
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _MATERIALIZED[materialized_df] = folder
    _SCOPE.get([]).append(materialized_df)
    return materialized_df


def materialize_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and release its intermediate tables."""
    with scratch_scope() as scoped_dfs:
        materialized_df = materialize(compute())
        scoped_dfs.remove(materialized_df)
    _SCOPE.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed.

    Other DataFrames are ignored, including those derived from a materialized result.
    """
    for df in dfs:
        if df in _MATERIALIZED:
            _MATERIALIZED.pop(df).discard()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """On exit, ``release`` every DataFrame that this thread materialized inside the block."""
    scoped_dfs: list[DataFrame] = []
    token = _SCOPE.set(scoped_dfs)
    try:
        yield scoped_dfs
    finally:
        _SCOPE.reset(token)
        release(*scoped_dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block; lost partitions are recomputed.

    Use this for micro-batches, where materializing would accumulate scratch tables.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results, raising on failure."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]
