"""Queries that ingest the topic and the archive into stored tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.aggregates import named_exprs
from pagetide.serving.migration import migrate_users
from pagetide.serving.tables import (
    PAGES,
    SERVING_TABLES,
    USERS,
    ServingTable,
    compact_archive,
    read_serving_tables,
)
from pagetide.sources.folders import Folder
from pagetide.sources.inputs import input_path, read_input, stream_input
from pagetide.sources.topic import EARLIEST, FolderTopic, StartPosition
from pagetide.streaming.ingest import (
    make_batch_writer,
    parse_events_for_tables,
    run_ingest,
)
from pagetide.streaming.landing import read_landed, start_landing
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import materialize, create_scratch_folder, scratch_scope

# Default starting timestamp for ingest_from_newest_record.
STARTED_AT = datetime(2024, 1, 29, 18, 30, tzinfo=timezone.utc)


def run_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into new users and pages tables, restarting the stream partway through."""
    return _ingest_with_restart(spark, data_dir, EARLIEST, batch_size=None)


def ingest_from_newest_record(
    spark: SparkSession,
    data_dir: str,
    start: StartPosition = STARTED_AT,
    batch_size: int | None = None,
) -> DataFrame:
    """Populate new users and pages tables, skipping records from before ingestion started."""
    return _ingest_with_restart(spark, data_dir, start, batch_size)


def ingest_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the stored users table and return the result."""
    return _ingest_into_copy(spark, data_dir, USERS, "stored_users")


def ingest_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of the stored pages table and return the result."""
    return _ingest_into_copy(spark, data_dir, PAGES, "stored_pages")


def land_events_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as typed events partitioned by event date and summarize the output."""
    scratch_dir = create_scratch_folder(spark)
    records = stream_input(spark, data_dir, "topic_records")
    await_queries(
        start_landing(
            records, f"{scratch_dir}/events", StreamRunner(f"{scratch_dir}/progress")
        )
    )
    summary_exprs = named_exprs(
        records="count(*)",
        first_offset="min(record_offset)",
        last_offset="max(record_offset)",
        first_time="min(meta.dt)",
        last_time="max(meta.dt)",
    )
    landed_events = read_landed(spark, f"{scratch_dir}/events")
    return landed_events.groupBy("event_date", "record_partition").agg(*summary_exprs)


def compact_page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a table with the latest record for each page."""
    return compact_archive(
        read_input(spark, data_dir, "page_events"), create_scratch_folder(spark)
    ).read()


def compact_serving_tables(
    spark: SparkSession, data_dir: str, writes: int = 8
) -> DataFrame:
    """Upsert the topic into copies of the serving tables in small batches, then compact them."""
    scratch_dir = create_scratch_folder(spark)
    for table in SERVING_TABLES:
        table.seed(read_input(spark, data_dir, f"stored_{table.name}"), scratch_dir)
    events = parse_events_for_tables(read_input(spark, data_dir, "topic_records"))
    write_batch = make_batch_writer(spark, scratch_dir)
    with scratch_scope():
        events_with_batch_id = events.selectExpr(
            "*", f"pmod(record_offset, {writes}) AS turn"
        )
        batches = materialize(events_with_batch_id, partition_by=["turn"])
        for batch_id in range(writes):
            write_batch(batches.filter(f"turn = {batch_id}"), f"turn-{batch_id}")
    for table in SERVING_TABLES:
        table.spec.open(spark, scratch_dir).compact()
    return read_serving_tables(spark, scratch_dir)


def migrate_users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the users table by user, domain and page to prevent key collisions between pages."""
    table_names = ("stored_users", "stored_pages", "topic_records")
    inputs = (read_input(spark, data_dir, name) for name in table_names)
    return migrate_users(*inputs, create_scratch_folder(spark)).read()


def _ingest_with_restart(
    spark: SparkSession, data_dir: str, start: StartPosition, batch_size: int | None
) -> DataFrame:
    """Ingest the topic's first file, then restart from the checkpoint to ingest the rest."""
    scratch_dir = create_scratch_folder(spark)
    topic_path = input_path(data_dir, "topic_records")
    if Folder(spark, topic_path).is_file():
        # A file stream cannot stop partway through a file, so split a single-file input.
        records = read_input(spark, data_dir, "topic_records")
        topic_path = f"{scratch_dir}/topic"
        records.write.option("maxRecordsPerFile", records.count() // 2 + 1).parquet(
            topic_path
        )
    runner = StreamRunner(f"{scratch_dir}/progress")
    first_file = min(
        FolderTopic(spark, topic_path).read().inputFiles(), default="*"
    ).rpartition("/")[2]
    for file_glob in (first_file, "*"):
        topic = FolderTopic(spark, topic_path, {"pathGlobFilter": file_glob})
        run_ingest(
            topic.stream(start, batch_size, runner.progress), scratch_dir, runner
        )
    return read_serving_tables(spark, scratch_dir)


def _ingest_into_copy(
    spark: SparkSession, data_dir: str, table: ServingTable, stored: str
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    table.seed(read_input(spark, data_dir, stored), scratch_dir)
    records = stream_input(spark, data_dir, "topic_records")
    run_ingest(records, scratch_dir, StreamRunner(f"{scratch_dir}/progress"), [table])
    return table.read(spark, scratch_dir)
