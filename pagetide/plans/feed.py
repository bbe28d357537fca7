"""Queries that relay the feed to the topic and encode or decode topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.events import feed
from pagetide.events.codec import decode_events, encode_events
from pagetide.events.creations import flatten_events
from pagetide.quality.repair import republish_missing
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources.inputs import read_input, stream_input
from pagetide.sources.topic import FolderTopic
from pagetide.streaming.relay import start_relay
from pagetide.streaming.runner import StreamRunner, await_queries
from pagetide.workspace import create_scratch_folder


def relay_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's data lines to a topic and list each as published or dead-lettered."""
    scratch_dir = create_scratch_folder(spark)
    topic = FolderTopic(spark, f"{scratch_dir}/topic")
    lines = stream_input(spark, data_dir, "feed_lines")
    await_queries(start_relay(lines, topic, StreamRunner(f"{scratch_dir}/progress")))
    line_exprs = ("line_id", "string(payload) AS message")
    events = flatten_events(
        topic.read(with_lines=True), "line_id", "payload", "event_id"
    )
    return events.selectExpr(*line_exprs, "true AS published", "event_id").union(
        topic.dead_letters(with_lines=True).selectExpr(*line_exprs, "false", "NULL")
    )


def assemble_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feed lines into complete SSE messages, including those the relay would drop."""
    return feed.assemble_messages(read_input(spark, data_dir, "feed_lines"))


def feed_resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upstream timestamp from which to resume each feed connection."""
    return feed.get_resume_positions(read_input(spark, data_dir, "feed_lines"))


def republish_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish undelivered feed events to a copy of the topic and return them."""
    topic = FolderTopic(spark, f"{create_scratch_folder(spark)}/topic")
    topic.publish(read_input(spark, data_dir, "topic_records"))
    return republish_missing(read_input(spark, data_dir, "feed_lines"), topic)


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic record into typed event columns."""
    return decode_events(read_input(spark, data_dir, "topic_records")).selectExpr(
        "record_partition",
        "record_offset",
        "ingest_ts",
        "string(record_key) AS record_key",
        *EVENT_COLUMNS,
    )


def encode_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic for replay and decode selected fields of the new records."""
    topic = FolderTopic(spark, f"{create_scratch_folder(spark)}/topic")
    topic.publish(encode_events(read_input(spark, data_dir, "page_events")))
    records = topic.read().selectExpr(
        "record_offset AS record_id", "record_key", "payload"
    )
    event_columns = (
        "event_id",
        "event_time",
        "page_id",
        "page_title",
        "user_groups",
        "comment",
    )
    return flatten_events(records, *records.columns, *event_columns)
