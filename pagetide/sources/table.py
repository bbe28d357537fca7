"""Merge-on-read Parquet tables with upsert support.

Write cost depends on the rows written, not on the table size: each write adds a directory, and
reads merge rows by key using the table's merge function. ``compact`` persists the merged
result, after which a read is a plain scan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, broadcast, col, desc, struct

from pagetide.operators.joins import fits_broadcast
from pagetide.operators.merges import WRITE_NUMBER_COL, MergeFunction, newest_row
from pagetide.schemas import Schema, to_ddl, to_sql_type
from pagetide.sources.commits import CHANGE, SNAPSHOT, Commit, CommitLog, WriteFn
from pagetide.sources.folders import Folder
from pagetide.sources.inputs import create_empty_df

_METADATA_FILE = "_table.json"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and merge function. Without a key, rows are never merged.

    Files are sorted by the key columns, ascending except for those listed in ``descending``.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    merge: MergeFunction = newest_row
    descending: tuple[str, ...] = ()

    @property
    def order(self) -> list[Column]:
        """The sort order of the rows in each file."""
        return [
            desc(name) if name in self.descending else asc(name) for name in self.key
        ]

    def exists(self, spark: SparkSession, location: str) -> bool:
        """Return whether a table with this name exists under ``location``."""
        return Folder(spark, f"{location}/{self.name}").has(_METADATA_FILE)

    def create(self, spark: SparkSession, location: str) -> Table:
        """Open the table under ``location``, creating an empty one if it does not exist."""
        folder = Folder(spark, f"{location}/{self.name}")
        if folder.has(_METADATA_FILE):
            return self.open(spark, location)
        folder.write_text(_METADATA_FILE, self._description())
        return Table(spark, folder.path, self)

    def open(self, spark: SparkSession, location: str) -> Table:
        """Open the existing table under ``location``, validating its schema and key."""
        folder = Folder(spark, f"{location}/{self.name}")
        if not folder.has(_METADATA_FILE):
            raise FileNotFoundError(f"There is no table at {folder.path}.")
        if folder.read_text(_METADATA_FILE) != self._description():
            raise ValueError(
                f"The table at {folder.path} has other columns or another key."
            )
        return Table(spark, folder.path, self)

    def _description(self) -> str:
        return json.dumps({"columns": self.schema, "key": self.key}, indent=2)


class Table:
    """A stored table. Get one from ``TableSpec.create`` or ``TableSpec.open``.

    ``label`` is an idempotency key: a write that reuses an earlier label is skipped, so a
    replayed micro-batch is safe even when writing its rows twice would not be.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.commits = CommitLog(spark, path)

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless it has already been written to."""
        if not self.commits.live():
            self.replace(df)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``. Readers see the old rows until the write commits."""
        self.commits.add(self._writer(df), SNAPSHOT, label)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` using the merge function. Its rows must not conflict with each other."""
        self.commits.add(self._writer(df), CHANGE if self.commits.live() else SNAPSHOT)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append ``df`` without a shuffle and return whether the label was new.

        Intended for tables that have no key or whose merge function ignores write order.
        """
        return self.commits.add(self._writer(df), CHANGE, label)

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        return self._current(self.commits.live())

    def compact(self) -> None:
        """Compact the table into one snapshot. Safe to run while a stream is writing."""
        live_commits = self.commits.live()
        if live_commits and live_commits[-1].kind == CHANGE:
            df = self._current(live_commits)
            clustered = df.repartitionByRange(*self.spec.order) if self.spec.key else df
            self.commits.summarize(self._writer(clustered), through=live_commits[-1])

    def _current(self, live_commits: list[Commit]) -> DataFrame:
        key_cols = list(self.spec.key)
        columns = list(self.spec.schema)
        if not live_commits:
            return create_empty_df(self.spark, self.spec.schema)
        if not key_cols or live_commits[-1].kind == SNAPSHOT:
            return self._scan(live_commits).selectExpr(*columns)
        if live_commits[0].kind == CHANGE:
            return self._merge(self._scan(live_commits))
        snapshot = self._scan(live_commits[:1])
        changes = self._scan(live_commits[1:])
        changed_keys = changes.select(struct(*key_cols).alias("changed_key"))
        if fits_broadcast(snapshot) or not fits_broadcast(changed_keys):
            return self._merge(snapshot.unionByName(changes))
        # Large table with few changes: broadcast the keys to avoid shuffling unchanged rows.
        join_condition = struct(*key_cols) == col("changed_key")
        matched = snapshot.join(broadcast(changed_keys), join_condition, "left_semi")
        unchanged = snapshot.join(
            broadcast(changed_keys), join_condition, "left_anti"
        ).selectExpr(*columns)
        return self._merge(matched.unionByName(changes)).unionByName(unchanged)

    def _merge(self, df: DataFrame) -> DataFrame:
        versioned = df.selectExpr(*self.spec.schema, WRITE_NUMBER_COL)
        return self.spec.merge(versioned, self.spec.key).selectExpr(*self.spec.schema)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.spec.schema, WRITE_NUMBER_COL: "bigint"})
        )
        return reader.option("basePath", self.commits.path).parquet(
            *map(self.commits.folder, commits)
        )

    def _writer(self, df: DataFrame) -> WriteFn:
        columns = self.spec.schema.items()
        typed_df = df.selectExpr(
            *(f"{name}::{to_sql_type(dtype)} AS {name}" for name, dtype in columns)
        )
        # Sorted files let key lookups skip nearly all Parquet pages.
        sorted_df = (
            typed_df.sortWithinPartitions(*self.spec.order)
            if self.spec.key
            else typed_df
        )
        return sorted_df.write.parquet
