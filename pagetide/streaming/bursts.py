"""Alerts for bursts of page creations by users who are not flagged as bots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import DAY, MINUTE, period_start
from pagetide.sources.table import TableSpec
from pagetide.streaming.runner import StreamRunner

BURST_ALERTS = TableSpec(
    "burst_alerts",
    {
        "window_start": "timestamp",
        "domain": "string",
        "user_name": "string",
        "number_of_pages": "bigint",
        "first_time": "timestamp",
        "last_time": "timestamp",
    },
    ("window_start", "domain", "user_name"),
)

_COLUMNS = ("event_id", "event_time", "domain", "user_name")


def start_burst_alerts(
    events: DataFrame,
    location: str,
    runner: StreamRunner,
    window: timedelta = 10 * MINUTE,
    min_pages: int = 5,
) -> StreamingQuery:
    """Upsert one alert per window, domain and user name with at least ``min_pages`` distinct events.

    Late events are never dropped: they create or update the alert for their event-time window.
    The state store holds the event IDs and totals, so a batch updates only the affected windows.
    """
    if DAY % window:
        raise ValueError(
            f"A day must hold a whole number of windows, unlike those of {window}."
        )
    non_bot_events = (
        filter_not_null(flatten_events(events, *_COLUMNS, "is_bot"), *_COLUMNS)
        .filter("is_bot IS NOT true")
        .withColumn("window_start", period_start("event_time", window))
    )
    # Deduplicate only the IDs: a redelivery must not count twice, but its timestamp may differ.
    distinct_ids = non_bot_events.select(*BURST_ALERTS.key, "event_id").dropDuplicates()
    event_times = non_bot_events.select(*BURST_ALERTS.key, "event_time")
    agg_exprs = named_exprs(
        number_of_pages="count(event_id)",
        first_time="min(event_time)",
        last_time="max(event_time)",
    )
    grouped = distinct_ids.unionByName(event_times, allowMissingColumns=True).groupBy(
        *BURST_ALERTS.key
    )
    alerts = grouped.agg(*agg_exprs).filter(f"number_of_pages >= {min_pages}")
    return runner.keep_current(
        BURST_ALERTS.create(events.sparkSession, location), alerts
    )
