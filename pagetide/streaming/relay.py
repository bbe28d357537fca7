"""The streaming job that relays the SSE feed to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pagetide.events.feed import flag_valid_json, parse_sse_lines
from pagetide.sources.topic import Topic
from pagetide.streaming.runner import StreamRunner


def start_relay(lines: DataFrame, topic: Topic, runner: StreamRunner) -> StreamingQuery:
    """Publish the JSON payload of each SSE data line in ``lines`` as one record.

    Invalid JSON does not fail the stream: it is routed to the topic's ``dead_letters`` in the
    same pass. Delivery to a folder topic is exactly-once, even across restarts, with
    consecutive offsets. Delivery to Kafka is at-least-once.
    """
    topic.create()
    messages = flag_valid_json(parse_sse_lines(lines)).selectExpr(
        "line_id", "message", "received_at AS sent_at", "NOT is_json AS rejected"
    )
    return runner.each_batch("relay", messages, topic.send, reused=True)
