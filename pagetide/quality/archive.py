"""Completeness and timeliness metrics for archived events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import (
    HOUR,
    floor_divide,
    to_micros,
    period_start,
    utc_date,
)
from pagetide.operators.percentiles import exact_percentiles
from pagetide.statistics.windows import WINDOW_HOURS
from pagetide.workspace import materialize

# Fields that the jobs depend on, split by whether they are compared as strings or as numbers.
_TEXT_FIELDS = (
    "meta.uri",
    "meta.domain",
    "page_id",
    "page_title",
    "performer.user_text",
)
_NUMBER_FIELDS = {
    "meta.dt": "unix_micros(meta.dt)",
    "page_namespace": "page_namespace",
    "performer.user_id": "performer.user_id",
    "performer.user_is_bot": "bigint(performer.user_is_bot)",
}


def field_completeness(archive: DataFrame) -> DataFrame:
    """Compute the null count, null rate and exact distinct count per ingest date and field."""
    stack_rows = [f"'{field}', {field}, NULL" for field in _TEXT_FIELDS]
    stack_rows += [f"'{field}', NULL, {expr}" for field, expr in _NUMBER_FIELDS.items()]
    value_counts = (
        archive.withColumn("ingest_date", utc_date("ingest_ts"))
        .selectExpr(
            "ingest_date",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (field, text, num)",
        )
        .groupBy("ingest_date", "field", "text", "num")
        .agg(*named_exprs(occurrences="count(*)"))
        .selectExpr("*", "text IS NULL AND num IS NULL AS is_null")
    )
    null_count_sql = "sum(IF(is_null, occurrences, 0))"
    return value_counts.groupBy("ingest_date", "field").agg(
        *named_exprs(
            records="sum(occurrences)",
            null_count=null_count_sql,
            null_share=f"{null_count_sql} / sum(occurrences)",
            distinct_values="count_if(NOT is_null)",
        )
    )


def missed_by_hourly_runs(archive: DataFrame) -> DataFrame:
    """Count records per event-time hour by arrival status relative to the six runs covering it.

    A record is ``on_time`` if it arrived by the first run, ``revised`` if a later run picked it
    up, ``missed`` if it arrived after all six, or ``on_the_hour`` if its event time falls exactly
    on the hour boundary, which the last run excludes.
    """
    delay_micros_sql = "unix_micros(ingest_ts) - unix_micros(window_start)"
    status_sql = f"""CASE WHEN event_time = window_start THEN 'on_the_hour'
                    WHEN {delay_micros_sql} <= {to_micros(HOUR)} THEN 'on_time'
                    WHEN {delay_micros_sql} <= {to_micros(WINDOW_HOURS * HOUR)} THEN 'revised'
                    ELSE 'missed' END AS fate"""
    statuses = ("on_the_hour", "on_time", "revised", "missed")
    return (
        _deduplicate_arrivals(archive)
        .withColumn("window_start", period_start("event_time", HOUR))
        .selectExpr("window_start", status_sql)
        .groupBy("window_start")
        .agg(
            *named_exprs(
                records="count(*)",
                **{name: f"count_if(fate = '{name}')" for name in statuses},
            )
        )
    )


def ingest_lag(archive: DataFrame) -> DataFrame:
    """Compute exact percentiles of the event-to-ingest lag in milliseconds, per ingest hour."""
    lag_ms = floor_divide("unix_micros(ingest_ts) - unix_micros(event_time)", 1000)
    histogram = materialize(
        _deduplicate_arrivals(archive)
        .groupBy(
            period_start("ingest_ts", HOUR).alias("ingest_hour"), lag_ms.alias("value")
        )
        .agg(*named_exprs(occurrences="count(*)"))
    )
    totals = histogram.groupBy("ingest_hour").agg(
        *named_exprs(
            records="sum(occurrences)",
            early="sum(IF(value < 0, occurrences, 0))",
            max_ms="max(value)",
        )
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return totals.join(
        exact_percentiles(histogram, "ingest_hour", percentiles), "ingest_hour"
    ).select("ingest_hour", "records", "early", *percentiles, "max_ms")


def _deduplicate_arrivals(archive: DataFrame) -> DataFrame:
    """Return distinct (record ID, ingest time, event time) rows with a non-null event time."""
    timestamps = flatten_events(archive, "record_id", "ingest_ts", "event_time")
    return filter_not_null(timestamps, "event_time").distinct()
