"""The three statistics tables: one row per hour of day, each with a sorted array of entries.

The key ``time_start`` has no date, so each table holds at most 24 rows and each day overwrites
the previous one. ``window_start`` identifies the date of a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc

from pagetide import schemas
from pagetide.functions.aggregates import collect_sorted_list
from pagetide.functions.clock import HOURS_PER_DAY, hour_of_day, hour_start
from pagetide.operators.ranking import top_k_per_group
from pagetide.sources.table import TableSpec
from pagetide.statistics.creators import TOP_USER_COLUMNS, top_users
from pagetide.statistics.domains import (
    BOT_COLUMNS,
    HOURLY_COLUMNS,
    bot_pages_by_domain,
    hourly_pages_by_domain,
)
from pagetide.statistics.windows import Windows

ComputeFn = Callable[[DataFrame, Windows], DataFrame]


def hourly_page_lists(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Return one row of domain counts per hour with events. Hour 23 has ``time_end`` '24'."""
    hourly_stats = (
        hourly_pages_by_domain(events, windows)
        .groupBy("start_hour")
        .agg(_collect_domain_counts("created_pages"))
    )
    return _with_time_columns(hourly_stats, time_end=hour_of_day("start_hour") + 1)


def bot_page_lists(events: DataFrame, windows: Windows) -> DataFrame:
    """Return one row of bot page counts by domain for each of the last 24 windows, even if empty."""
    return _collect_window_lists(
        bot_pages_by_domain,
        events,
        windows,
        _collect_domain_counts("created_by_bots", where="is_entry"),
    )


def top_user_lists(events: DataFrame, windows: Windows) -> DataFrame:
    """Return one row of top users for each of the last 24 windows, even if empty."""
    user_struct = "struct(user_id, user_name, number_of_pages, page_titles)"
    users = collect_sorted_list(user_struct, ["list_position"], where="is_entry").alias(
        "users"
    )
    return _collect_window_lists(top_users, events, windows, users)


@dataclass(frozen=True)
class Statistic:
    """A statistics table and how it is computed.

    ``lists`` computes the table's rows from the event ``columns``. ``entries`` names the array
    column; ``subject`` and ``count`` name each entry's dimension and page count fields.
    """

    name: str
    schema: schemas.Schema
    columns: tuple[str, ...]
    lists: ComputeFn
    entries: str
    subject: str
    count: str

    @property
    def spec(self) -> TableSpec:
        """The table spec, with ``time_start`` as the upsert key."""
        return TableSpec(
            self.name, {**self.schema, "window_start": "timestamp"}, ("time_start",)
        )

    def seed(self, df: DataFrame, location: str) -> None:
        """Initialize the table from ``df``. Dates are unknown, so ``window_start`` is null."""
        seed_df = df.selectExpr("*", "NULL AS window_start")
        self.spec.create(df.sparkSession, location).seed(seed_df)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the current rows of the table under ``location``."""
        return self.spec.open(spark, location).read()

    def rows(self, events: DataFrame, windows: Windows) -> DataFrame:
        """Compute the rows for ``windows``, keeping only the latest for each ``time_start``."""
        stats = self.lists(events, windows)
        if len(windows.starts) + windows.hours <= HOURS_PER_DAY:
            return stats
        return top_k_per_group(stats, ["time_start"], [desc("window_start")], 1).drop(
            "list_position"
        )


HOURLY_PAGES = Statistic(
    "stats_created_pages",
    schemas.STATS_CREATED_PAGES,
    HOURLY_COLUMNS,
    hourly_page_lists,
    entries="statistics",
    subject="domain",
    count="created_pages",
)
BOT_PAGES = Statistic(
    "stats_domains",
    schemas.STATS_DOMAINS,
    BOT_COLUMNS,
    bot_page_lists,
    entries="statistics",
    subject="domain",
    count="created_by_bots",
)
BUSIEST_USERS = Statistic(
    "stats_users",
    schemas.STATS_USERS,
    TOP_USER_COLUMNS,
    top_user_lists,
    entries="users",
    subject="user_id",
    count="number_of_pages",
)
STATISTICS = (HOURLY_PAGES, BOT_PAGES, BUSIEST_USERS)


def _collect_domain_counts(count_col: str, where: str = "true") -> Column:
    """Collect domains and their counts into an array sorted by count descending, nulls last."""
    order_by = [f"{count_col} IS NULL", f"-{count_col}", "domain IS NULL", "domain"]
    return collect_sorted_list(
        f"struct(domain, {count_col})", order_by, where=where
    ).alias("statistics")


def _collect_window_lists(
    compute_fn: ComputeFn, events: DataFrame, windows: Windows, agg_expr: Column
) -> DataFrame:
    """Flag the rows from ``compute_fn`` as ``is_entry`` and nest them per window with ``agg_expr``.

    Only the last 24 windows are computed. Each yields a row, so older ones would be overwritten.
    """
    recent_windows = windows.last(HOURS_PER_DAY)
    start_hours = events.sparkSession.range(
        recent_windows.starts.start, recent_windows.starts.stop, numPartitions=1
    )
    window_stats = (
        compute_fn(events, recent_windows)
        .selectExpr("*", "true AS is_entry")
        .unionByName(start_hours.toDF("start_hour"), allowMissingColumns=True)
        .groupBy("start_hour")
        .agg(agg_expr)
    )
    return _with_time_columns(
        window_stats, time_end=hour_of_day(f"start_hour + {windows.hours}")
    )


def _with_time_columns(df: DataFrame, time_end: Column) -> DataFrame:
    return df.select(
        hour_start("start_hour").alias("window_start"),
        hour_of_day("start_hour").cast("string").alias("time_start"),
        time_end.cast("string").alias("time_end"),
        "*",
    ).drop("start_hour")
