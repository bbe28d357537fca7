"""Streaming queries. Each processes all available input and returns the table it maintains."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide.sources.inputs import read_input, stream_input
from pagetide.sources.table import TableSpec
from pagetide.streaming import (
    bursts,
    counters,
    dedupe,
    domain_counts,
    profiles,
    talk_pages,
)
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import create_scratch_folder


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first delivery so each page creation is counted once."""
    records = stream_input(spark, data_dir, "topic_records")
    return _run_stream_to_completion(
        dedupe.start_dedupe, dedupe.DISTINCT_EVENTS, records
    ).drop("event_key")


def stream_hourly_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain page counts per hour and domain, counting late events separately."""
    records = stream_input(spark, data_dir, "topic_records")
    return _run_stream_to_completion(
        counters.start_hourly_pages, counters.LIVE_HOURLY_PAGES, records
    )


def stream_bot_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain bot-created page counts per domain for each six-hour sliding window."""
    records = stream_input(spark, data_dir, "topic_records")
    return _run_stream_to_completion(
        counters.start_bot_windows, counters.LIVE_BOT_PAGES, records
    )


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 registered users by page count for each six-hour sliding window."""
    records = stream_input(spark, data_dir, "topic_records")
    return _run_stream_to_completion(
        counters.start_top_users, counters.LIVE_TOP_USERS, records
    )


def stream_domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running page count per domain and flag new domains."""
    return _run_stream_to_completion(
        domain_counts.start_domain_counts,
        domain_counts.DOMAIN_PAGE_COUNTS,
        stream_input(spark, data_dir, "topic_records"),
        read_input(spark, data_dir, "stored_pages"),
    )


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one profile per registered page creator, handling out-of-order events."""
    records = stream_input(spark, data_dir, "topic_records")
    return _run_stream_to_completion(
        profiles.start_profiles, profiles.USER_PROFILES, records
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users without the bot flag who create five or more pages in ten minutes."""
    events = stream_input(spark, data_dir, "page_events")
    return _run_stream_to_completion(
        bursts.start_burst_alerts, bursts.BURST_ALERTS, events
    )


def stream_talk_page_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new articles with their talk pages created within a day."""
    events = stream_input(spark, data_dir, "page_events")
    return _run_stream_to_completion(
        talk_pages.start_talk_page_pairs, talk_pages.TALK_PAGE_PAIRS, events
    )


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery], output_spec: TableSpec, *inputs: DataFrame
) -> DataFrame:
    spark = inputs[0].sparkSession
    scratch_dir = create_scratch_folder(spark)
    await_queries(start(*inputs, scratch_dir, StreamRunner(f"{scratch_dir}/progress")))
    return output_spec.open(spark, scratch_dir).read()
