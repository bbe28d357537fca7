"""Streaming deduplication of redelivered events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events
from pagetide.functions.aggregates import named_exprs
from pagetide.schemas import RECORD_ORDER
from pagetide.sources.table import TableSpec
from pagetide.streaming.runner import StreamRunner

DISTINCT_EVENTS = TableSpec(
    "distinct_events",
    {
        "event_key": "string",
        "record_partition": "bigint",
        "record_offset": "bigint",
        "event_id": "string",
        "ingest_ts": "timestamp",
        "event_time": "timestamp",
        "domain": "string",
        "page_title": "string",
    },
    ("event_key",),
)

_CONTENT_COLUMNS = ("event_id", "event_time", "domain", "page_title")
# Events without an ID cannot be deduplicated, so fall back to the record's partition and offset.
_EVENT_KEY = (
    "coalesce('id:' || event_id, 'at:' || record_partition || ':' || record_offset)"
)


def start_dedupe(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Keep the first record of each event in ``DISTINCT_EVENTS``, dropping malformed payloads.

    ``dropDuplicates`` would keep an arbitrary duplicate and shuffle all duplicates of an event
    to one task. A streaming ``min`` keeps the earliest record and allows partial aggregation.
    """
    events = flatten_events(records, *RECORD_ORDER, *_CONTENT_COLUMNS, "intact").filter(
        "intact"
    )
    first_record_sql = f"min(struct({', '.join([*RECORD_ORDER, *_CONTENT_COLUMNS])}))"
    deduplicated = events.groupBy(*named_exprs(event_key=_EVENT_KEY)).agg(
        *named_exprs(kept=first_record_sql)
    )
    table = DISTINCT_EVENTS.create(records.sparkSession, location)
    return runner.keep_current(table, deduplicated.selectExpr("event_key", "kept.*"))
