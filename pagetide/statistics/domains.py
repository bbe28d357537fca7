"""Page counts per domain: hourly totals and bot-created pages per window.

These functions take the output of ``flatten_events`` and return one row per domain and period;
``statistics.tables`` collects those rows into the stored arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.functions.aggregates import named_exprs
from pagetide.statistics.windows import SLOT_COLUMNS, Windows, with_slot

HOURLY_COLUMNS = ("event_time", "domain")
BOT_COLUMNS = ("event_time", "domain", "is_bot")


def hourly_pages_by_domain(
    events: DataFrame, windows: Windows = Windows()
) -> DataFrame:
    """Count ``created_pages`` per hour (``start_hour``) and domain.

    Events with a null domain form a group with a count of 0. If ``windows`` spans several runs,
    each hour gets the counts from the last run that would have seen any events in it.
    """
    slotted_events = with_slot(windows.covered(events))
    if windows.starts is None or windows.is_single:
        counts = slotted_events.groupBy("hour", "domain").agg(
            *named_exprs(created_pages="count(domain)")
        )
    else:
        counts = _get_final_hourly_counts(slotted_events, last_start=windows.starts[-1])
    return counts.withColumnRenamed("hour", "start_hour")


def bot_pages_by_domain(events: DataFrame, windows: Windows = Windows()) -> DataFrame:
    """Count ``created_by_bots`` per window and domain: 0 if no bots, null if all flags are null."""
    return windows.totals(events, ["domain"], created_by_bots="bigint(is_bot)")


def _get_final_hourly_counts(slotted_events: DataFrame, last_start: int) -> DataFrame:
    """Return the hourly counts after a series of runs whose last window starts at ``last_start``.

    The last run to cover an hour is the one whose window starts on it, and that run excludes
    events exactly on the hour. If the hour has no other events, the previous run's count is kept.
    """
    return (
        slotted_events.groupBy(*SLOT_COLUMNS, "domain")
        .agg(*named_exprs(pages="count(domain)"))
        .selectExpr("*", "bool_and(on_the_hour) OVER (PARTITION BY hour) AS no_others")
        .filter(f"NOT on_the_hour OR hour > {last_start} OR no_others")
        .groupBy("hour", "domain")
        .agg(*named_exprs(created_pages="sum(pages)"))
    )
