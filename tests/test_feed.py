"""Tests for feed parsing, relay and repair. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from pagetide.events import feed
from pagetide.plans.definitions import load_sql_definition
from pagetide.quality.gaps import find_offset_gaps
from pagetide.quality.repair import republish_missing
from pagetide.schemas import FEED_LINES
from pagetide.serving.tables import PAGES
from pagetide.sources.captures import import_captures
from pagetide.sources.inputs import read_input, read_parquet, stream_parquet
from pagetide.sources.topic import FolderTopic
from pagetide.streaming.ingest import run_ingest
from pagetide.streaming.relay import start_relay
from pagetide.streaming.runner import await_queries
from tests.building import (
    utc_time,
    simulate_crash_before_commit,
    append_parquet_file,
    make_event,
    make_df,
    encode_payload,
    records,
    settings,
)
from tests.comparing import assert_same_rows, collect_dicts, run_sql, collect_tuples


def make_feed_lines(*texts: str, first: int = 0) -> list[tuple]:
    return [
        (line_id, 1, utc_time("30 22:00"), text)
        for line_id, text in enumerate(texts, first)
    ]


def make_data_line(**fields) -> str:
    return f"data: {encode_payload(make_event(**fields)).decode()}"


def test_relay_tokenizes_lines_on_whitespace(spark):
    texts = [
        'data: {"a":  "x\u00a0 y"}',
        "\u3000data:\t1 ",
        "data:",
        "data:{}",
        "DATA: 1",
        "",
        ":",
    ]
    messages = feed.parse_sse_lines(make_df(spark, FEED_LINES, make_feed_lines(*texts)))
    assert collect_tuples(
        feed.flag_valid_json(messages), "line_id", "message", "is_json"
    ) == [
        (0, '{"a": "x y"}', True),
        (1, "1", True),
        (2, "", False),
    ]


def test_assembled_messages_preserve_sse_fields_and_whitespace(spark):
    texts = ["id: 1", "", "event: error", "data:a  b", "  ", "data:  c", ""]
    texts += ["data", "id", "event:", "", "data: never finished"]
    assert collect_tuples(
        feed.assemble_messages(make_df(spark, FEED_LINES, make_feed_lines(*texts)))
    ) == [
        (3, 1, "error", "1", "a  b\n c"),
        (7, 1, "message", "", ""),
    ]


@pytest.mark.parametrize("chunk_lines", [1, 16, 100])
def test_messages_and_ids_span_chunk_boundaries(spark, odd_dir, chunk_lines):
    messages = feed.assemble_messages(
        read_input(spark, odd_dir, "feed_lines"), chunk_lines
    )
    assert_same_rows(
        collect_dicts(messages),
        run_sql(load_sql_definition("assemble_feed_messages"), odd_dir),
    )


def test_resume_position_uses_last_valid_id_line_even_if_timestamp_decreases(spark):
    id_line = 'id: [{{"topic":"east","partition":0,"timestamp":{}}}]'.format
    texts = [
        id_line(1706635999000),
        id_line(1706635846999),
        id_line(5)[:-1],
        id_line('"5"'),
    ]
    assert collect_tuples(
        feed.get_resume_positions(make_df(spark, FEED_LINES, make_feed_lines(*texts)))
    ) == [(1, "east", 0, 2, 1706635846999, "2024-01-30 17:30:46")]


def test_capture_import_is_idempotent_and_ordered_across_splits(
    spark, tmp_path, many_tasks
):
    captures = {
        name: [f"data: {name}{i}" if i % 3 else "" for i in range(200)]
        for name in "abc"
    }
    text_path = tmp_path / "text"
    feed_path = str(tmp_path / "feed")
    text_path.mkdir()
    for names in ("ba", "c", ""):
        for name in names:
            (text_path / name).write_text(
                "".join(f"{text}\r\n" for text in captures[name])
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            import_captures(spark, str(text_path), feed_path)
    lines = collect_tuples(read_parquet(spark, feed_path, FEED_LINES))
    assert [(row[0], row[3]) for row in lines] == list(
        enumerate(sum(captures.values(), []), 1)
    )
    connection_ids = [row[1] for row in lines[::200]]
    assert len(set(connection_ids)) == 3
    assert [row[1] for row in lines] == [
        conn_id for conn_id in connection_ids for _ in range(200)
    ]


def test_relay_resumes_without_data_loss_or_duplicates(spark, tmp_path, runner):
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def append_and_relay(lines: list[tuple]) -> None:
        path = append_parquet_file(tmp_path / "feed", FEED_LINES, lines)
        await_queries(
            start_relay(stream_parquet(spark, path, FEED_LINES), topic, runner)
        )

    append_and_relay(make_feed_lines('data: {"é": 1}', "data: oops"))
    simulate_crash_before_commit(runner)
    append_and_relay(make_feed_lines('data: {"é": 1}', "data: null", first=2))
    relayed = topic.read(with_lines=True)
    assert collect_tuples(
        relayed, "record_offset", "line_id", "record_key", "payload"
    ) == [
        (0, 0, None, '{"é": 1}'.encode()),
        (1, 2, None, '{"é": 1}'.encode()),
        (2, 3, None, b"null"),
    ]
    rejected = topic.dead_letters(with_lines=True)
    assert collect_tuples(rejected, "record_offset", "line_id", "payload") == [
        (0, 1, b"oops")
    ]


def test_relay_repair_and_ingest_share_one_topic(spark, tmp_path, location, runner):
    texts = (
        text
        for i in range(6)
        for text in (make_data_line(event_id=f"e{i}", page_id=i), "")
    )
    lines = make_feed_lines(*texts)
    topic = FolderTopic(spark, str(tmp_path / "topic"))

    def append_and_relay(batch: list[tuple]) -> None:
        path = append_parquet_file(tmp_path / "feed", FEED_LINES, batch)
        await_queries(
            start_relay(stream_parquet(spark, path, FEED_LINES), topic, runner)
        )

    def ingest_and_get_page_ids() -> list[int]:
        assert find_offset_gaps(topic.read()).isEmpty()
        run_ingest(topic.stream(), location, runner, [PAGES])
        return [
            page_id for (page_id,) in collect_tuples(PAGES.read(spark, location), "id")
        ]

    append_and_relay(lines[:2] + lines[4:8])
    assert ingest_and_get_page_ids() == [0, 2, 3]
    received_lines = make_df(spark, FEED_LINES, lines[:10])
    assert collect_tuples(republish_missing(received_lines, topic), "event_id") == [
        ("e1",),
        ("e4",),
    ]
    assert collect_tuples(republish_missing(received_lines, topic)) == []
    append_and_relay(lines[10:])
    assert ingest_and_get_page_ids() == [0, 1, 2, 3, 4, 5]
    publish_order = collect_tuples(
        topic.read(with_lines=True), "record_offset", "line_id"
    )
    assert publish_order == list(enumerate([0, 4, 6, 2, 8, 10]))


def test_missing_events_are_republished_once(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    topic.publish(
        records(
            spark,
            make_event(event_id="sent"),
            encode_payload(make_event(event_id="cut"))[:-1],
        )
    )
    event_ids = ["lost", "sent", "cut", "lost", None]
    texts = (
        make_data_line(event_id=event_id, title=f"Line {i}")
        for i, event_id in enumerate(event_ids)
    )
    lines = make_df(spark, FEED_LINES, make_feed_lines(*texts))
    assert collect_tuples(republish_missing(lines, topic)) == [
        ("cut", 2, 1, "a.example", "Line 2"),
        ("lost", 0, 2, "a.example", "Line 0"),
    ]
    assert collect_tuples(republish_missing(lines, topic)) == []
    assert collect_tuples(topic.read(), "record_offset") == [(0,), (1,), (2,), (3,)]
