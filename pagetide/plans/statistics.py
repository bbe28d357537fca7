"""Batch statistics queries: hourly runs, catch-up after an outage, and backfills."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from pagetide.end_to_end import recover, run_all_stages
from pagetide.sources.inputs import read_input, stream_input
from pagetide.sources.topic import FolderTopic
from pagetide.statistics import backfill, summaries
from pagetide.statistics.refresh import catch_up, run_statistics, write_stats
from pagetide.statistics.tables import BOT_PAGES, BUSIEST_USERS, HOURLY_PAGES, Statistic
from pagetide.statistics.windows import Windows, window_bounds
from pagetide.streaming.landing import read_landed, start_landing
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import create_scratch_folder

# Default reporting timestamps for the queries below.
AS_OF = datetime(2024, 1, 31, 2, 30, tzinfo=timezone.utc)
FIRST_MISSED_RUN = datetime(2024, 1, 30, 0, tzinfo=timezone.utc)


def run_batch_statistics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write all three statistics tables for the last six full hours and list their entries."""
    scratch_dir = create_scratch_folder(spark)
    run_statistics(read_input(spark, data_dir, "topic_records"), scratch_dir, as_of)
    return summaries.list_entries(spark, scratch_dir)


def refresh_hourly_page_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the last six full hours into a copy of the stored hourly page counts per domain."""
    return _refresh_copy(spark, data_dir, HOURLY_PAGES, as_of)


def refresh_bot_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the last six full hours into a copy of the stored bot page counts per domain."""
    return _refresh_copy(spark, data_dir, BOT_PAGES, as_of)


def refresh_top_user_stats(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the last six full hours into a copy of the stored top users table."""
    return _refresh_copy(spark, data_dir, BUSIEST_USERS, as_of)


def catch_up_missed_runs(
    spark: SparkSession,
    data_dir: str,
    first_due: datetime = FIRST_MISSED_RUN,
    last_due: datetime = AS_OF,
) -> DataFrame:
    """Catch up on hourly runs missed during an outage and return totals for each output row."""
    scratch_dir = create_scratch_folder(spark)
    catch_up(
        read_input(spark, data_dir, "topic_records"), scratch_dir, first_due, last_due
    )
    return summaries.row_totals(spark, scratch_dir)


def feed_to_domain_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the relay, ingest and statistics stages on the feed and return a per-domain report."""
    return run_all_stages(
        stream_input(spark, data_dir, "feed_lines"), create_scratch_folder(spark), as_of
    )


def recover_dropped_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair a copy of the topic, update all tables and report the recovered data per domain."""
    scratch_dir = create_scratch_folder(spark)
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    topic.publish(read_input(spark, data_dir, "topic_records"))
    lines = read_input(spark, data_dir, "feed_lines")
    return recover(
        lines, topic, scratch_dir, StreamRunner(f"{scratch_dir}/progress"), as_of
    )


def statistics_from_landed_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Land the topic by date and compute statistics from only the window's date partitions."""
    scratch_dir = create_scratch_folder(spark)
    records = stream_input(spark, data_dir, "topic_records")
    await_queries(
        start_landing(
            records, f"{scratch_dir}/events", StreamRunner(f"{scratch_dir}/progress")
        )
    )
    run_statistics(
        read_landed(spark, f"{scratch_dir}/events", window_bounds(as_of)),
        scratch_dir,
        as_of,
    )
    return summaries.list_entries(spark, scratch_dir)


def backfill_hourly_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill page counts per domain for every hour in the archive, keyed by date and hour."""
    archive = read_input(spark, data_dir, "page_events")
    return backfill.backfill_hourly_pages(archive, create_scratch_folder(spark)).read()


def backfill_bot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bot-created page counts per domain for every six-hour window in the archive."""
    archive = read_input(spark, data_dir, "page_events")
    return backfill.backfill_bot_windows(archive, create_scratch_folder(spark)).read()


def backfill_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top 20 users and their page titles for every six-hour window in the archive."""
    archive = read_input(spark, data_dir, "page_events")
    return backfill.backfill_top_users(archive, create_scratch_folder(spark)).read()


def _refresh_copy(
    spark: SparkSession, data_dir: str, statistic: Statistic, as_of: datetime
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark)
    statistic.seed(read_input(spark, data_dir, statistic.name), scratch_dir)
    records = read_input(spark, data_dir, "topic_records")
    write_stats(records, scratch_dir, Windows.of_run(as_of), [statistic])
    return statistic.read(spark, scratch_dir).drop("window_start")
