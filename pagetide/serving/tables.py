"""Definitions of the two serving tables and their projections from events.

``users`` is keyed by user and ingest time, and ``pages`` by page id and domain. Both use
last-write-wins semantics per column, and a null never overwrites an existing value.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from pagetide import schemas
from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.parsing import parse_signed_integer
from pagetide.operators.merges import latest_known_values, version_column
from pagetide.schemas import RECORD_ORDER, TOPIC_RECORDS, Schema
from pagetide.sources.table import Table, TableSpec

_VERSION_SCHEMA: Schema = {name: TOPIC_RECORDS[name] for name in RECORD_ORDER}


def project_users(events: DataFrame, *extra: str) -> DataFrame:
    """Project flattened events to ``users`` rows, using ingest time rather than event time."""
    page_id = parse_signed_integer("page_id").alias("page_id")
    return events.select(
        *named_exprs(id="user_id", name="user_name"), page_id, "ingest_ts", *extra
    )


def project_pages(events: DataFrame, *extra: str) -> DataFrame:
    """Project flattened events to ``pages`` rows. Ids and namespaces that fail to cast are null."""
    return events.select(
        parse_signed_integer("page_id").alias("id"),
        *named_exprs(url="url", title="page_title", domain="domain"),
        *named_exprs(namespace="try_cast(page_namespace AS int)"),
        *extra,
    )


@dataclass(frozen=True)
class ServingTable:
    """A serving table definition, with its required event columns and projection function."""

    name: str
    schema: Schema
    key: tuple[str, ...]
    columns: tuple[str, ...]
    project: Callable[..., DataFrame]

    @property
    def spec(self) -> TableSpec:
        """The storage spec, in which a version column tracks the source record of each value."""
        storage_schema = {
            **self.schema,
            **dict.fromkeys(self._versions, _VERSION_SCHEMA),
        }
        return TableSpec(
            self.name,
            storage_schema,
            self.key,
            latest_known_values,
            descending=self.key[1:],
        )

    def seed(self, df: DataFrame, location: str) -> None:
        """Create the table from ``df``. Seed rows are treated as older than every topic record."""
        unversioned = df.selectExpr(
            "*", *(f"NULL AS {name}" for name in self._versions)
        )
        self.spec.create(df.sparkSession, location).seed(unversioned)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the current rows of the table under ``location``."""
        return self.spec.open(spark, location).read().selectExpr(*self.schema)

    def changes(self, events: DataFrame) -> DataFrame:
        """Return one versioned row per flattened event, including rows with null key columns."""
        version_expr = f"struct({', '.join(RECORD_ORDER)})"
        versioned = events.selectExpr(
            "*", *(f"{version_expr} AS {name}" for name in self._versions)
        )
        return self.project(versioned, *self._versions)

    @property
    def _versions(self) -> list[str]:
        return [version_column(name) for name in self.schema if name not in self.key]


USERS = ServingTable(
    "users",
    schemas.USERS,
    key=("id", "ingest_ts"),
    columns=("user_id", "user_name", "page_id"),
    project=project_users,
)
PAGES = ServingTable(
    "pages",
    schemas.PAGES,
    key=("id", "domain"),
    columns=("page_id", "url", "page_title", "domain", "page_namespace"),
    project=project_pages,
)
SERVING_TABLES = (USERS, PAGES)

ARCHIVED_PAGES = TableSpec(
    "archived_pages",
    {
        "id": "bigint",
        "domain": "string",
        "url": "string",
        "title": "string",
        "namespace": "int",
        "ingest_ts": "timestamp",
        "record_id": "bigint",
        "versions": "bigint",
    },
    PAGES.key,
)


def read_serving_tables(spark: SparkSession, location: str) -> DataFrame:
    """Return the union of both tables, with ``table_name`` and the key columns first."""
    users, pages = (
        table.read(spark, location).withColumn("table_name", lit(table.name))
        for table in SERVING_TABLES
    )
    columns = dict.fromkeys(
        ["table_name", *USERS.key, *PAGES.key, *USERS.schema, *PAGES.schema]
    )
    return users.unionByName(pages, allowMissingColumns=True).selectExpr(*columns)


def compact_archive(archive: DataFrame, location: str) -> Table:
    """Overwrite ``ARCHIVED_PAGES`` with each page's latest archived record, including nulls."""
    order_cols = ("ingest_ts", "record_id")
    writes = project_pages(
        flatten_events(archive, *PAGES.columns, *order_cols), *order_cols
    )
    latest = expr("max(struct(ingest_ts, record_id, url, title, namespace)) AS latest")
    pages = (
        filter_not_null(writes, *PAGES.key)
        .distinct()
        .groupBy(*PAGES.key)
        .agg(latest, *named_exprs(versions="count(*)"))
    )
    table = ARCHIVED_PAGES.create(archive.sparkSession, location)
    table.replace(pages.select(*PAGES.key, "latest.*", "versions"))
    return table
