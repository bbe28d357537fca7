"""Top users by pages created in each window, with their names and page titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc

from pagetide.functions.aggregates import (
    concat_ordered_lists,
    latest_non_null_entry,
    named_exprs,
    collect_sorted_list,
)
from pagetide.functions.clock import MINUTE, period_number
from pagetide.operators.joins import skew_aware_join, materialize_for_size_stats
from pagetide.operators.ranking import top_k_per_group
from pagetide.statistics.windows import SLOT_COLUMNS, Windows, with_slot

TOP_USERS = 20
TOP_USER_COLUMNS = ("event_time", "user_id", "user_name", "page_title")

_CHUNK_DURATION = 10 * MINUTE


def top_users_order() -> list[Column]:
    """Return the sort order for user rankings: page count descending, then user ID ascending."""
    return [desc("number_of_pages"), asc("user_id")]


def top_users(
    events: DataFrame, windows: Windows = Windows(), k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users by page count per window, with their rank in ``list_position``.

    ``user_name`` is the latest non-null name, and ``page_titles`` is sorted by creation time.
    Anonymous events form a single group with a page count of 0, so it ranks last.

    Users are ranked on counts first. Names and titles are then collected only for the top
    users, once across all overlapping windows. ``events`` is scanned twice.
    """
    counts = windows.totals(
        events, ["user_id"], number_of_pages="bigint(user_id IS NOT NULL)"
    )
    # Wrapping the join key in a struct makes it null-safe, so anonymous events still match.
    join_key = "struct(user_id) AS creator"
    ranked_users = materialize_for_size_stats(
        top_k_per_group(counts, ["start_hour"], top_users_order(), k)
    )
    ranked_users = ranked_users.selectExpr("*", join_key)
    top_user_hours = ranked_users.selectExpr(
        "creator",
        f"explode(sequence(start_hour, start_hour + {windows.hours - 1})) AS hour",
    )
    keyed_events = with_slot(windows.covered(events)).selectExpr("*", join_key)
    top_user_events = skew_aware_join(
        keyed_events, top_user_hours, ["creator", "hour"], ["event_time"], "left_semi"
    )
    return (
        windows.spread(_collect_title_chunks(top_user_events))
        .join(ranked_users, ["start_hour", "creator"])
        .groupBy("start_hour", "list_position", "user_id")
        .agg(
            *named_exprs(
                user_name="max(latest_name).value",
                number_of_pages="max(number_of_pages)",
            ),
            concat_ordered_lists("titles", ["first_time"]).alias("page_titles"),
        )
    )


def _collect_title_chunks(events: DataFrame) -> DataFrame:
    """Collect each creator's titles in short time buckets to reduce skew from high-volume bots."""
    return events.groupBy(
        "creator", *SLOT_COLUMNS, period_number("event_time", _CHUNK_DURATION)
    ).agg(
        *named_exprs(first_time="min(event_time)"),
        latest_non_null_entry("user_name", ["event_time"]).alias("latest_name"),
        collect_sorted_list(
            "page_title", ["event_time"], where="page_title IS NOT NULL"
        ).alias("titles"),
    )
