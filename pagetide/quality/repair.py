"""Recovery of events that the relay failed to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagetide.events.creations import flatten_events, filter_not_null
from pagetide.events.feed import parse_sse_lines
from pagetide.functions.aggregates import named_exprs
from pagetide.sources.topic import Topic
from pagetide.workspace import materialize, scratch_scope


def find_missing_events(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the feed events whose ID does not appear in the topic's ``records``.

    Each event's fields come from its first feed line, and ``copies`` counts its lines.
    """
    messages = parse_sse_lines(lines).withColumnRenamed("message", "payload")
    delivered_ids = filter_not_null(
        flatten_events(records, "event_id"), "event_id"
    ).distinct()
    return (
        filter_not_null(
            flatten_events(messages, "event_id", "line_id", "domain", "page_title"),
            "event_id",
        )
        .groupBy("event_id")
        .agg(
            *named_exprs(
                copies="count(*)", line="min(struct(line_id, domain, page_title))"
            )
        )
        .join(delivered_ids, "event_id", "left_anti")
        .select("event_id", "line.line_id", "copies", "line.domain", "line.page_title")
    )


def republish_missing(lines: DataFrame, topic: Topic) -> DataFrame:
    """Append each missing event to ``topic`` once, in feed order, and return those events.

    Idempotent: a second run appends nothing. ``find_missing_events`` shuffles only IDs and
    titles; full messages are fetched afterwards, for the missing events only.
    """
    missing_events = materialize(find_missing_events(lines, topic.read()))
    if not missing_events.isEmpty():
        messages = parse_sse_lines(lines.join(missing_events, "line_id", "left_semi"))
        columns = (
            "line_id",
            "message",
            "current_timestamp() AS sent_at",
            "false AS rejected",
        )
        with scratch_scope():
            topic.send(materialize(messages.selectExpr(*columns)))
    return missing_events
