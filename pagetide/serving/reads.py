"""Single-request queries on the serving and statistics tables, for applications and the CLI.

An invalid argument raises ``ValueError``, and a query with no match returns no rows. Arguments
become predicates that are pushed down to the Parquet scan. To process requests in batches, use
``lookups``, ``ranges`` and ``reports``.
"""

from __future__ import annotations

import re
from datetime import datetime, time, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, asc_nulls_last, col, desc, lit

from pagetide.functions.aggregates import named_exprs
from pagetide.functions.clock import HOURS_PER_DAY, as_utc
from pagetide.functions.parsing import ID_PATTERN, TIME_PATTERN
from pagetide.serving.reports import ENTRIES_AS_MAPS
from pagetide.serving.views import (
    deduplicate_pages_by_id,
    count_pages_by_domain,
    collect_page_lists,
)
from pagetide.statistics.windows import WINDOW_HOURS, window_bounds


def page_by_id(pages: DataFrame, page_id: int | str) -> DataFrame:
    """Return a page's id, URL, title and namespace, breaking ties by the domain that sorts last."""
    page = deduplicate_pages_by_id(pages.filter(col("id") == parse_id(page_id)))
    return page.select("id", "url", "title", "namespace")


def pages_by_user(users: DataFrame, user_id: int | str) -> DataFrame:
    """Return one row whose ``pages_ids`` lists the pages the user created, newest first."""
    return collect_page_lists(users.filter(col("id") == parse_id(user_id))).select(
        "pages_ids"
    )


def count_pages_for_domain(pages: DataFrame, domain: str) -> DataFrame:
    """Return one row with the domain and its ``number_of_pages``."""
    if not domain:
        raise ValueError("The domain must not be empty.")
    return count_pages_by_domain(pages.filter(col("domain") == domain))


def users_in_range(
    users: DataFrame, start: str | None, end: str | None, as_of: datetime
) -> DataFrame:
    """Count pages per user from ``start`` to ``end`` inclusive, highest count first.

    ``start`` defaults to midnight on the UTC day of ``as_of``, and ``end`` to ``as_of``.
    """
    return _count_pages_in_range(users, start, end, as_of, "id", "name")


def users_in_range_by_page(
    users: DataFrame, start: str | None, end: str | None, as_of: datetime
) -> DataFrame:
    """Count rows as in ``users_in_range``, but grouped by user and page."""
    return _count_pages_in_range(users, start, end, as_of, "id", "name", "page_id")


def read_domains_stats(stats_domains: DataFrame, as_of: datetime) -> DataFrame:
    """Read the bot-created page counts per domain for the six full hours before ``as_of``."""
    return _get_window_row(stats_domains, as_of).select(
        "time_start", "time_end", "statistics"
    )


def read_users_stats(stats_users: DataFrame, as_of: datetime) -> DataFrame:
    """Read the stored top users for the six full hours before ``as_of``."""
    return _get_window_row(stats_users, as_of).select("time_start", "time_end", "users")


def read_created_pages_stats(
    stats_created_pages: DataFrame, as_of: datetime, limit: int = WINDOW_HOURS
) -> DataFrame:
    """Read page counts as maps for the ``limit`` full hours before ``as_of``, newest first."""
    hour_keys = [
        str((as_utc(as_of).hour - hours_ago) % HOURS_PER_DAY)
        for hours_ago in range(1, limit + 1)
    ]
    return (
        stats_created_pages.filter(col("time_start").isin(hour_keys))
        .orderBy(array_position(lit(hour_keys), col("time_start")))
        .selectExpr("time_start", "time_end", f"{ENTRIES_AS_MAPS} AS statistics")
    )


def parse_id(value: int | str) -> int:
    """Parse a page or user id, which must consist of ASCII digits and fit in a bigint."""
    if not re.fullmatch(ID_PATTERN, str(value)) or int(value) >= 2**63:
        raise ValueError(f"{value!r} is not a valid id.")
    return int(value)


def parse_time(text: str) -> datetime:
    """A real UTC time written exactly like ``2024-01-25T09:00:00Z``."""
    if not re.fullmatch(TIME_PATTERN, text):
        raise ValueError(f"{text!r} is not a time like 2024-01-25T09:00:00Z.")
    return as_utc(datetime.fromisoformat(text.removesuffix("Z")))


def _count_pages_in_range(
    users: DataFrame,
    start: str | None,
    end: str | None,
    as_of: datetime,
    *group_cols: str,
) -> DataFrame:
    as_of_utc = as_utc(as_of)
    start_ts = (
        parse_time(start)
        if start
        else datetime.combine(as_of_utc, time.min, timezone.utc)
    )
    end_ts = parse_time(end) if end else as_of_utc
    return (
        users.filter(col("ingest_ts").between(start_ts, end_ts))
        .groupBy(*group_cols)
        .agg(*named_exprs(number_of_pages="count(*)"))
        .orderBy(desc("number_of_pages"), *map(asc_nulls_last, group_cols))
    )


def _get_window_row(stats: DataFrame, as_of: datetime) -> DataFrame:
    start, _ = window_bounds(as_of)
    return stats.filter(col("time_start") == str(start.hour))
