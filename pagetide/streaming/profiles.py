"""The latest profile of each registered page creator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.functions.aggregates import latest_non_null, named_exprs
from pagetide.schemas import RECORD_ORDER
from pagetide.sources.table import TableSpec
from pagetide.streaming.runner import StreamRunner

_PROFILE_ATTRIBUTES = {
    "user_name": "string",
    "is_bot": "boolean",
    "user_groups": "array<string>",
    "edit_count": "bigint",
}
USER_PROFILES = TableSpec(
    "user_profiles",
    {
        "user_id": "bigint",
        **_PROFILE_ATTRIBUTES,
        "first_time": "timestamp",
        "last_time": "timestamp",
        "number_of_pages": "bigint",
    },
    ("user_id",),
)


def start_profiles(
    records: DataFrame, location: str, runner: StreamRunner
) -> StreamingQuery:
    """Start the stream that maintains ``USER_PROFILES``.

    Each attribute holds its latest non-null value by event time, so a late event
    increments the count but does not overwrite newer values.
    """
    events = flatten_events(
        records, "user_id", "event_time", *_PROFILE_ATTRIBUTES, *RECORD_ORDER
    )
    profiles = (
        filter_not_null(events, "user_id", "event_time")
        .groupBy("user_id")
        .agg(
            *(
                latest_non_null(name, ["event_time", *RECORD_ORDER]).alias(name)
                for name in _PROFILE_ATTRIBUTES
            ),
            *named_exprs(first_time="min(event_time)", last_time="max(event_time)"),
            *named_exprs(number_of_pages="count(*)"),
        )
    )
    return runner.keep_current(
        USER_PROFILES.create(records.sparkSession, location), profiles
    )
