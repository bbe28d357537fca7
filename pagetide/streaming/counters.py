"""The three statistics, updated incrementally from topic records without hourly replays.

Late records are never dropped. Hourly and bot page counts are additive, so each batch appends
its partial sums to the table and the stream is stateless. The leaderboard needs a running total
for every user, which Spark keeps in an on-disk state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import latest_non_null, named_exprs
from pagetide.functions.clock import HOUR, to_micros, period_start
from pagetide.operators.merges import newest_row, summed
from pagetide.operators.ranking import top_k_per_group
from pagetide.sources.table import TableSpec
from pagetide.statistics.creators import TOP_USERS, top_users_order
from pagetide.statistics.domains import BOT_COLUMNS, HOURLY_COLUMNS
from pagetide.statistics.windows import WINDOW_HOURS, Windows, with_slot
from pagetide.streaming.runner import StreamRunner

_SLIDING_WINDOWS = Windows()


def _rank_users(counts: DataFrame) -> DataFrame:
    return top_k_per_group(counts, ["window_start"], top_users_order(), TOP_USERS)


def _merge_leaderboard(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge leaderboard rows by re-ranking users on their latest counts."""
    return _rank_users(newest_row(rows, [*key, "user_id"]))


LIVE_HOURLY_PAGES = TableSpec(
    "live_hourly_pages",
    {
        "window_start": "timestamp",
        "domain": "string",
        "created_pages": "bigint",
        "late_pages": "bigint",
    },
    ("window_start", "domain"),
    summed,
)
LIVE_BOT_PAGES = TableSpec(
    "live_bot_pages",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "domain": "string",
        "created_by_bots": "bigint",
        "records": "bigint",
    },
    ("window_start", "window_end", "domain"),
    summed,
)
LIVE_TOP_USERS = TableSpec(
    "live_top_users",
    {
        "window_start": "timestamp",
        "list_position": "int",
        "user_id": "bigint",
        "user_name": "string",
        "number_of_pages": "bigint",
    },
    ("window_start",),
    _merge_leaderboard,
)


def start_hourly_pages(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Start the stream that maintains ``LIVE_HOURLY_PAGES``.

    An hour closes when the last batch run that covers it is due. Records ingested after that
    count as ``late_pages``. Unlike a watermark, this cutoff is independent of batch boundaries.
    """
    is_late = f"unix_micros(ingest_ts) - unix_micros(window_start) > {to_micros(WINDOW_HOURS * HOUR)}"

    def aggregate_batch(events: DataFrame) -> DataFrame:
        windowed_events = events.withColumn(
            "window_start", period_start("event_time", HOUR)
        )
        return windowed_events.groupBy("window_start", "domain").agg(
            *named_exprs(
                created_pages=f"count_if(NOT {is_late})",
                late_pages=f"count_if({is_late})",
            )
        )

    events = filter_not_null(
        flatten_events(records, *HOURLY_COLUMNS, "ingest_ts"), *HOURLY_COLUMNS
    )
    table = LIVE_HOURLY_PAGES.create(records.sparkSession, location)
    return runner.keep_adding(table, events, aggregate_batch)


def start_bot_windows(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain bot page counts per sliding window and domain in ``LIVE_BOT_PAGES``."""

    def aggregate_batch(events: DataFrame) -> DataFrame:
        totals = _SLIDING_WINDOWS.totals(
            events, ["domain"], created_by_bots="bigint(is_bot)", records="1"
        )
        return _SLIDING_WINDOWS.with_bounds(totals)

    table = LIVE_BOT_PAGES.create(records.sparkSession, location)
    return runner.keep_adding(
        table, flatten_events(records, *BOT_COLUMNS), aggregate_batch
    )


def start_top_users(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain the most active registered users per sliding window in ``LIVE_TOP_USERS``.

    Counts only increase, so a window's top K must come from its previous top K or the top K of
    the users updated in a batch. Each batch therefore writes only its own top K.
    """
    events = filter_not_null(
        flatten_events(records, "event_time", "user_id", "user_name"), "user_id"
    )
    windowed_events = _SLIDING_WINDOWS.with_bounds(
        _SLIDING_WINDOWS.spread(with_slot(_SLIDING_WINDOWS.covered(events)))
    )
    counts = windowed_events.groupBy("window_start", "user_id").agg(
        latest_non_null("user_name", ["event_time"]).alias("user_name"),
        *named_exprs(number_of_pages="count(*)"),
    )
    table = LIVE_TOP_USERS.create(records.sparkSession, location)
    return runner.keep_current(table, counts, finish=_rank_users)
