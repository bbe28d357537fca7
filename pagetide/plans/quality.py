"""Data quality queries for the topic, the serving tables and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.quality import archive, drift, gaps, tables
from pagetide.quality.validation import quarantine_records
from pagetide.sources.inputs import read_input
from pagetide.workspace import create_scratch_folder


def validate_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate topic records and return the quarantined ones with their rejection reasons."""
    records = read_input(spark, data_dir, "topic_records")
    _, quarantine_table = quarantine_records(records, create_scratch_folder(spark))
    return quarantine_table.read().select(
        "record_partition", "record_offset", "reasons", "payload"
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset gaps in each partition, which a replay cannot recover."""
    return gaps.find_offset_gaps(read_input(spark, data_dir, "topic_records"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed payload fields and types with the declared event schema."""
    return drift.detect_schema_drift(read_input(spark, data_dir, "topic_records"))


def reconcile_pages_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows a topic replay would insert or update in the pages table."""
    records = read_input(spark, data_dir, "topic_records")
    return tables.reconcile_pages(records, read_input(spark, data_dir, "stored_pages"))


def user_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages overwritten in the users table by key collisions on user and ingest time."""
    return tables.user_key_collisions(read_input(spark, data_dir, "topic_records"))


def ambiguous_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pages that a lookup by ID cannot return because another domain uses the same ID."""
    return tables.ambiguous_page_ids(read_input(spark, data_dir, "stored_pages"))


def events_missed_by_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour that arrived too late for that hour's first run or all six runs."""
    return archive.missed_by_hourly_runs(read_input(spark, data_dir, "page_events"))


def event_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily null rate of each field that the jobs depend on."""
    return archive.field_completeness(read_input(spark, data_dir, "page_events"))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly percentiles of the lag between event time and ingest time."""
    return archive.ingest_lag(read_input(spark, data_dir, "page_events"))
