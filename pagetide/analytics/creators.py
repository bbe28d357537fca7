"""Creator activity over time: sessionization and cohort retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import MINUTE, to_micros, period_number, utc_date


def sessionize_page_creations(
    archive: DataFrame, gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Group each user's events into sessions, splitting on inactivity longer than ``gap``.

    Events in the same time bucket of length ``gap`` always share a session. Pre-aggregating them
    bounds the per-user sort by the number of buckets and domains, regardless of page count.
    """
    columns = ("record_id", "user_id", "event_time", "domain", "is_bot")
    period_stats = (
        filter_not_null(flatten_events(archive, *columns), "user_id", "event_time")
        .distinct()
        .groupBy("user_id", period_number("event_time", gap).alias("period"), "domain")
        .agg(
            *named_exprs(
                first_time="min(event_time)",
                last_time="max(event_time)",
                pages="count(*)",
                by_bot="bool_or(is_bot IS true)",
            )
        )
    )
    user_window = "PARTITION BY user_id ORDER BY first_time"
    preceding_window = f"{user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    idle_micros = f"unix_micros(first_time) - unix_micros(max(last_time) OVER ({preceding_window}))"
    return (
        period_stats.selectExpr(
            "*", f"{idle_micros} > {to_micros(gap)} AS after_a_break"
        )
        .selectExpr("*", f"count_if(after_a_break) OVER ({user_window}) AS session")
        .groupBy("user_id", "session")
        .agg(
            *named_exprs(
                session_start="min(first_time)",
                session_end="max(last_time)",
                number_of_pages="sum(pages)",
                domains="count(DISTINCT domain)",
                by_bot="bool_or(by_bot)",
            )
        )
        .drop("session")
    )


def creator_retention(events: DataFrame) -> DataFrame:
    """Compute daily retention of non-bot creators, cohorted by the UTC date of their first page."""
    active_days = (
        filter_not_null(
            flatten_events(events, "user_id", "event_time", "is_bot"),
            "user_id",
            "event_time",
        )
        .filter("is_bot IS NOT true")
        .select("user_id", utc_date("event_time").alias("day"))
        .distinct()
    )
    return (
        active_days.selectExpr(
            "day", "min(day) OVER (PARTITION BY user_id) AS cohort_date"
        )
        .groupBy("cohort_date", *named_exprs(days_later="datediff(day, cohort_date)"))
        .agg(*named_exprs(active_users="count(*)"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_date) AS cohort_users"
        )
        .selectExpr("*", "active_users / cohort_users AS retention")
    )
