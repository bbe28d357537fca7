"""Reports served from the precomputed statistics for the last six hours.

The tables are keyed by hour of day, so the request date is ignored and hours wrap around at
midnight: a request at 02:30 maps to the window that starts at '20'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pagetide.functions.clock import HOUR, hour_of_day, period_number
from pagetide.operators.joins import skew_aware_join
from pagetide.statistics.windows import WINDOW_HOURS

# Convert each struct to a single-entry map. Map keys cannot be null, so a null domain is 'null'.
ENTRIES_AS_MAPS = """transform(statistics, entry ->
    IF(entry IS NULL, NULL, map(coalesce(entry.domain, 'null'), entry.created_pages)))"""


def report_bot_stats(requests: DataFrame, stats_domains: DataFrame) -> DataFrame:
    """Return bot-created page counts per domain for each ``bot_stats`` request, if ``found``."""
    return _build_window_report(
        requests.filter("endpoint = 'bot_stats'"), stats_domains, "statistics"
    )


def report_top_users(requests: DataFrame, stats_users: DataFrame) -> DataFrame:
    """Return the top users and their page titles for each ``top_users`` request, if ``found``."""
    return _build_window_report(
        requests.filter("endpoint = 'top_users'"), stats_users, "users"
    )


def report_hourly_stats(
    requests: DataFrame, stats_created_pages: DataFrame
) -> DataFrame:
    """Return any stored statistics for the six hours before each ``hourly_stats`` request."""
    request_hours = requests.filter("endpoint = 'hourly_stats'").selectExpr(
        "*", f"explode(sequence(1, {WINDOW_HOURS})) AS hours_ago"
    )
    return _join_stored_stats(request_hours, stats_created_pages, "inner").selectExpr(
        "request_id",
        "hours_ago",
        "time_start",
        "time_end",
        f"{ENTRIES_AS_MAPS} AS statistics",
    )


def _build_window_report(
    requests: DataFrame, stats: DataFrame, entries_col: str
) -> DataFrame:
    window_requests = requests.withColumn("hours_ago", lit(WINDOW_HOURS))
    return _join_stored_stats(window_requests, stats, "left").selectExpr(
        "request_id",
        "time_start IS NOT NULL AS found",
        "time_start",
        "time_end",
        entries_col,
    )


def _join_stored_stats(requests: DataFrame, stats: DataFrame, how: str) -> DataFrame:
    """Join each request to the statistics row starting ``hours_ago`` before the request hour."""
    keyed_requests = requests.withColumn(
        "hour", period_number("requested_at", HOUR)
    ).withColumn("key", hour_of_day("hour - hours_ago").cast("string"))
    return skew_aware_join(
        keyed_requests,
        stats.selectExpr("time_start AS key", "*"),
        ["key"],
        ["request_id"],
        how,
    )
