"""Backfill statistics from an event archive into history tables keyed by date and hour.

A rerun overwrites only the windows it computes. Each window is computed from the given events
alone, so the input should cover all of its hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.events.creations import flatten_events
from pagetide.operators.merges import newest_group
from pagetide.schemas import STATS_CREATED_PAGES
from pagetide.sources.table import Table, TableSpec
from pagetide.statistics.creators import TOP_USER_COLUMNS, top_users
from pagetide.statistics.domains import BOT_COLUMNS, HOURLY_COLUMNS, bot_pages_by_domain
from pagetide.statistics.tables import hourly_page_lists
from pagetide.statistics.windows import Windows

_KEY = ("window_start",)

HOURLY_PAGE_HISTORY = TableSpec(
    "hourly_page_history", {"window_start": "timestamp", **STATS_CREATED_PAGES}, _KEY
)
BOT_PAGE_HISTORY = TableSpec(
    "bot_page_history",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "domain": "string",
        "created_by_bots": "bigint",
        "list_position": "int",
    },
    _KEY,
    newest_group,
)
TOP_USER_HISTORY = TableSpec(
    "top_user_history",
    {
        "window_start": "timestamp",
        "list_position": "int",
        "user_id": "bigint",
        "user_name": "string",
        "number_of_pages": "bigint",
        "page_titles": "array<string>",
    },
    _KEY,
    newest_group,
)
HISTORY_TABLES = (HOURLY_PAGE_HISTORY, BOT_PAGE_HISTORY, TOP_USER_HISTORY)


def backfill_hourly_pages(events: DataFrame, location: str) -> Table:
    """Write the list of page counts per domain for every hour that has events."""
    hourly_stats = hourly_page_lists(flatten_events(events, *HOURLY_COLUMNS))
    return _upsert_history(HOURLY_PAGE_HISTORY, hourly_stats, location)


def backfill_bot_windows(
    events: DataFrame, location: str, windows: Windows = Windows()
) -> Table:
    """Write ranked counts of bot-created pages per domain for every window that has events."""
    order_by = "created_by_bots DESC NULLS LAST, domain NULLS LAST"
    ranked = bot_pages_by_domain(
        flatten_events(events, *BOT_COLUMNS), windows
    ).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY start_hour ORDER BY {order_by}) AS list_position",
    )
    return _upsert_history(BOT_PAGE_HISTORY, windows.with_bounds(ranked), location)


def backfill_top_users(
    events: DataFrame, location: str, windows: Windows = Windows()
) -> Table:
    """Write the top users and their page titles for every window that has events."""
    ranked_users = top_users(flatten_events(events, *TOP_USER_COLUMNS), windows)
    return _upsert_history(
        TOP_USER_HISTORY, windows.with_bounds(ranked_users), location
    )


def _upsert_history(spec: TableSpec, df: DataFrame, location: str) -> Table:
    table = spec.create(df.sparkSession, location)
    table.upsert(df)
    return table
