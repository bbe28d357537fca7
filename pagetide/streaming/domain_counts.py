"""Page counts per domain, maintained incrementally so that reads avoid a full scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.parsing import parse_signed_integer
from pagetide.schemas import Schema
from pagetide.serving.views import count_pages_by_domain
from pagetide.sources.inputs import stream_parquet
from pagetide.sources.table import TableSpec
from pagetide.streaming.runner import StreamRunner

DOMAIN_PAGE_COUNTS = TableSpec(
    "domain_page_counts",
    {
        "domain": "string",
        "number_of_pages": "bigint",
        "added_pages": "bigint",
        "is_new": "boolean",
        "first_added": "timestamp",
    },
    ("domain",),
)

_PAGE_KEY_SCHEMA: Schema = {"id": "bigint", "domain": "string"}
_INITIAL_PAGES = TableSpec("initial_pages", _PAGE_KEY_SCHEMA)
_ALL_FILES = 2**31 - 1


def start_domain_counts(
    records: DataFrame, stored_pages: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain ``DOMAIN_PAGE_COUNTS``, seeded from a snapshot of ``stored_pages`` on the first run.

    Each page is counted once, even if redelivered. The state store tracks every page: stored
    pages are loaded in the first batch, and later batches update only the pages they contain.
    """
    spark = records.sparkSession
    counts_table = DOMAIN_PAGE_COUNTS.create(spark, location)
    snapshot_table = _INITIAL_PAGES.create(spark, location)
    snapshot_table.seed(stored_pages)
    counts_table.seed(
        count_pages_by_domain(snapshot_table.read()).selectExpr(
            "*", "0 AS added_pages", "false AS is_new", "NULL AS first_added"
        )
    )
    (snapshot_commit,) = snapshot_table.commits.live()
    snapshot_pages = stream_parquet(
        spark,
        snapshot_table.commits.folder(snapshot_commit),
        _PAGE_KEY_SCHEMA,
        _ALL_FILES,
    )
    events = flatten_events(records, "page_id", "domain", "ingest_ts")
    incoming_pages = filter_not_null(
        events.withColumn("id", parse_signed_integer("page_id")), *_PAGE_KEY_SCHEMA
    )

    def write_batch(pages: DataFrame, batch_label: str) -> None:
        counts_table.replace(_update_counts(counts_table.read(), pages), batch_label)

    new_pages = _find_new_pages(snapshot_pages, incoming_pages)
    return runner.each_batch(
        counts_table.spec.name, new_pages, write_batch, reused=True, mode="update"
    )


def _find_new_pages(snapshot_pages: DataFrame, incoming_pages: DataFrame) -> DataFrame:
    """Return pages absent from the snapshot, with their first ingest time and an ``uncounted`` flag.

    In a stream, ``current_timestamp`` is the batch timestamp, which is stable across replays. A
    page is therefore uncounted if and only if all its occurrences share one batch timestamp.
    """
    occurrences = incoming_pages.selectExpr(
        *_PAGE_KEY_SCHEMA, "ingest_ts", "false AS stored"
    ).union(snapshot_pages.selectExpr(*_PAGE_KEY_SCHEMA, "NULL", "true"))
    return (
        occurrences.withColumn("batch_time", current_timestamp())
        .groupBy(*_PAGE_KEY_SCHEMA)
        .agg(
            *named_exprs(
                first_added="min(ingest_ts)",
                stored="bool_or(stored)",
                uncounted="min(batch_time) = max(batch_time)",
            )
        )
        .filter("NOT stored")
    )


def _update_counts(counts: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Merge a batch into the counts. An already counted page can still lower ``first_added``."""
    deltas = new_pages.selectExpr(
        "domain",
        "int(uncounted) AS number_of_pages",
        "int(uncounted) AS added_pages",
        "true AS is_new",
        "first_added",
    )
    agg_exprs = named_exprs(
        number_of_pages="sum(number_of_pages)",
        added_pages="sum(added_pages)",
        is_new="bool_and(is_new)",
        first_added="min(first_added)",
    )
    return counts.unionByName(deltas).groupBy("domain").agg(*agg_exprs)
