"""Flatten typed events to the column names shared by tables, statistics and analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.events.codec import decode_events
from pagetide.schemas import EVENT, prune_schema

# Maps flat column names to nested event field paths.
_FIELD_PATHS = {
    "event_id": "meta.id",
    "event_time": "meta.dt",
    "domain": "meta.domain",
    "url": "meta.uri",
    "user_id": "performer.user_id",
    "user_name": "performer.user_text",
    "is_bot": "performer.user_is_bot",
    "user_groups": "performer.user_groups",
    "edit_count": "performer.user_edit_count",
}


def is_encoded(events: DataFrame) -> bool:
    """Return whether the events are still JSON in a ``payload`` rather than typed columns."""
    return "payload" in events.columns


def flatten_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select the given flat columns. Unmapped names select the field or column of that name.

    ``events`` may be typed events or topic records, batch or streaming. For topic records, only
    the requested payload fields are parsed.
    """
    if is_encoded(events):
        available_columns = {*events.columns, "intact"}
        fields = (
            _FIELD_PATHS.get(name, name)
            for name in columns
            if name not in available_columns
        )
        events = decode_events(events, prune_schema(EVENT, fields))
    return events.selectExpr(
        *(f"{_FIELD_PATHS.get(name, name)} AS {name}" for name in columns)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
