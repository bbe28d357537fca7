"""Typed events partitioned by date, so that the statistics need not replay the whole topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.codec import decode_events
from pagetide.functions.clock import as_utc, utc_date
from pagetide.schemas import EVENT_COLUMNS, RECORD_ORDER, TOPIC_RECORDS, Schema
from pagetide.sources.inputs import read_parquet
from pagetide.streaming.runner import StreamRunner

LANDED_EVENTS: Schema = {
    **{name: TOPIC_RECORDS[name] for name in RECORD_ORDER},
    **EVENT_COLUMNS,
    "event_date": "date",
}


def start_landing(
    records: DataFrame, path: str, runner: StreamRunner
) -> StreamingQuery:
    """Write every record exactly once to its UTC event date partition, including late records.

    Records without a parseable event time go to the null partition.
    """
    events = decode_events(records).withColumn("event_date", utc_date("meta.dt"))
    writer = events.selectExpr(*LANDED_EVENTS).writeStream.partitionBy("event_date")
    return runner.start("landing", writer.format("parquet").option("path", path))


def read_landed(
    spark: SparkSession, path: str, time_range: tuple[datetime, datetime] | None = None
) -> DataFrame:
    """Read the landed events, pruning partitions to the dates in ``time_range`` if given."""
    events = read_parquet(spark, path, LANDED_EVENTS)
    if time_range is None:
        return events
    return events.filter(
        col("event_date").between(*(as_utc(bound).date() for bound in time_range))
    )
