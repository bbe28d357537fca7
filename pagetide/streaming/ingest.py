"""The streaming job that populates the serving tables from the topic."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.schemas import RECORD_ORDER
from pagetide.serving.tables import SERVING_TABLES, ServingTable
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import run_concurrently

log = logging.getLogger(__name__)


def _log_skipped(table: str, count: int) -> None:
    if count:
        log.warning("%s: skipped %d records with a null in the key", table, count)


def run_ingest(
    records: DataFrame,
    location: str,
    runner: StreamRunner,
    tables: Sequence[ServingTable] = SERVING_TABLES,
) -> dict[str, int]:
    """Run ``start_ingest`` to completion and return the number of records skipped per table."""
    skipped_counts = {table.name: 0 for table in tables}

    def track_skipped(table: str, count: int) -> None:
        skipped_counts[table] += count
        _log_skipped(table, count)

    await_queries(
        start_ingest(records, location, runner, tables, on_skipped=track_skipped)
    )
    return skipped_counts


def start_ingest(
    records: DataFrame,
    location: str,
    runner: StreamRunner,
    tables: Sequence[ServingTable] = SERVING_TABLES,
    on_skipped: Callable[[str, int], None] = _log_skipped,
) -> StreamingQuery:
    """Upsert a stream of topic ``records`` into the serving tables under ``location``.

    Missing tables are created. One query writes all ``tables``, so each record is parsed once
    and a failed write fails the whole run. Rows include their record's topic position, so
    batches need no shuffle and may arrive out of order. Each table skips records with a null key
    column; ``on_skipped`` is called with the table name and skipped count for each batch.
    """
    query_name = "_".join(["ingest", *(table.name for table in tables)])
    write_batch = make_batch_writer(records.sparkSession, location, tables, on_skipped)
    return runner.each_batch(
        query_name,
        parse_events_for_tables(records, tables),
        write_batch,
        reused=len(tables) > 1,
    )


def parse_events_for_tables(
    records: DataFrame, tables: Sequence[ServingTable] = SERVING_TABLES
) -> DataFrame:
    """Parse topic records into flat events with only the columns that ``tables`` need."""
    columns = dict.fromkeys(name for table in tables for name in table.columns)
    return flatten_events(records, *columns, *RECORD_ORDER)


def make_batch_writer(
    spark: SparkSession,
    location: str,
    tables: Sequence[ServingTable] = SERVING_TABLES,
    on_skipped: Callable[[str, int], None] = _log_skipped,
) -> Callable[[DataFrame, str], None]:
    """Return a function that writes a labelled ``parse_events_for_tables`` batch to every table."""
    target_tables = {table.name: table.spec.create(spark, location) for table in tables}

    def write_table(table: ServingTable, events: DataFrame, batch_label: str) -> None:
        has_null_key = " OR ".join(f"{name} IS NULL" for name in table.key)
        observation = Observation()
        changes = table.changes(events).observe(
            observation, *named_exprs(skipped=f"count_if({has_null_key})")
        )
        if target_tables[table.name].append(
            filter_not_null(changes, *table.key), batch_label
        ):
            on_skipped(table.name, observation.get["skipped"])

    def write_batch(events: DataFrame, batch_label: str) -> None:
        writes = (partial(write_table, table, events, batch_label) for table in tables)
        run_concurrently(events.sparkSession, *writes)

    return write_batch
