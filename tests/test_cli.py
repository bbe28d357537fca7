"""End-to-end CLI tests, from a text capture of the feed to query responses."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from pagetide.cli import main, start_position
from pagetide.commands import LIVE_TABLES
from pagetide.plans.catalog import QUERIES
from pagetide.schemas import FEED_LINES, LOOKUP_REQUESTS, TOPIC_RECORDS
from pagetide.serving.migration import USER_PAGES
from pagetide.sources.inputs import input_path
from pagetide.statistics.backfill import HISTORY_TABLES
from pagetide.streaming.counters import LIVE_HOURLY_PAGES
from pagetide.streaming.responses import RESPONSES
from tests.building import (
    utc_time,
    append_parquet_file,
    make_event,
    encode_payload,
    make_record,
)
from tests.comparing import collect_tuples

AS_OF_ARG = "--as-of 2024-01-31T02:30:00Z"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command, expanding ``@x`` to ``--x=<tmp_path>/x``, and return its stdout lines."""

    def run_command(command: str, exit_code: int = 0) -> list[str]:
        args = (
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg[0] == "@" else arg
            for arg in command.split()
        )
        assert main(list(args)) == exit_code
        return capsys.readouterr().out.splitlines()

    return run_command


def test_pipeline_runs_end_to_end(spark, tmp_path, location, run):
    events = [
        make_event(page_id=7, title="Zoë", bot=True),
        make_event(utc_time("31 01:00"), user=None, page_id=8),
    ]
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "connection").write_bytes(
        b"".join(
            b"event: message\ndata: " + encode_payload(event) + b"\n\n"
            for event in events
        )
    )
    run("capture @text @feed")
    run("relay @feed @topic @progress")
    assert run("ingest @topic @tables @progress") == [
        '{"skipped": {"users": 1, "pages": 0}}'
    ]
    run("land @topic @events @progress")
    run(f"statistics @events @tables {AS_OF_ARG}")
    catch_up_command = (
        f"catch-up @topic @tables --first-due 2024-01-31T00:00:00Z {AS_OF_ARG}"
    )
    assert run(catch_up_command) == ['{"runs": 3}']
    run("live live_hourly_pages @topic @tables @progress")
    assert LIVE_HOURLY_PAGES.open(spark, location).read().count() == 2
    obsolete_paths = run("compact @tables")
    assert obsolete_paths and all(Path(path).exists() for path in obsolete_paths)

    assert run("read page 7 @tables") == [
        '{"id":7,"url":null,"title":"Zoë","namespace":null}'
    ]
    assert run("read page 9 @tables", exit_code=1) == []
    assert run("read user 1 @tables") == ['{"pages_ids":[7]}']
    assert run("read domains @tables") == ['{"domain":"a.example"}']
    assert run("read domain a.example @tables") == [
        '{"domain":"a.example","number_of_pages":2}'
    ]
    assert run("read users @tables --start 2024-01-01T00:00:00Z") == [
        '{"id":1,"name":"Ada","number_of_pages":1}'
    ]
    assert run(f"read hourly-stats @tables {AS_OF_ARG}") == [
        '{"time_start":"1","time_end":"2","statistics":[{"a.example":1}]}',
        '{"time_start":"21","time_end":"22","statistics":[{"a.example":1}]}',
    ]
    (bot_stats,) = map(json.loads, run(f"read bot-stats @tables {AS_OF_ARG}"))
    assert bot_stats["statistics"] == [{"domain": "a.example", "created_by_bots": 1}]
    (top_users,) = map(json.loads, run(f"read top-users @tables {AS_OF_ARG}"))
    assert [user["page_titles"] for user in top_users["users"]] == [["Zoë"], ["Title"]]

    append_parquet_file(
        tmp_path / "requests", LOOKUP_REQUESTS, [(1, utc_time("31 02:30"), "user", "1")]
    )
    run("respond @requests @tables @progress")
    assert collect_tuples(RESPONSES.open(spark, location).read()) == [
        (1, 200, '{"pages_ids":[7]}')
    ]


def test_all_stages_resume_from_previous_run(spark, tmp_path, run):
    for line_id, event in enumerate(
        [make_event(page_id=7, bot=True), make_event(utc_time("29 12:00"), page_id=8)]
    ):
        line = (
            line_id,
            1,
            utc_time("30 22:00"),
            f"data: {encode_payload(event).decode()}",
        )
        append_parquet_file(tmp_path / "feed", FEED_LINES, [line])
        (report,) = map(json.loads, run(f"all-stages @feed @tables {AS_OF_ARG}"))
        assert list(report.values()) == ["a.example", line_id + 1, 1, 1]


def test_repair_recover_and_migrate_after_starting_from_latest_offset(
    spark, tmp_path, location, run
):
    events = [make_event(event_id=f"e{i}", page_id=i) for i in range(3)]
    lines = [
        (i, 1, utc_time("30 22:00"), f"data: {encode_payload(event).decode()}")
        for i, event in enumerate(events)
    ]
    append_parquet_file(tmp_path / "topic", TOPIC_RECORDS, [make_record(events[0], 0)])
    run(
        "ingest @topic @tables @progress --start newest --batch-size 1 --option latestFirst=false"
    )
    append_parquet_file(tmp_path / "feed", FEED_LINES, lines[:2])
    assert run("repair @feed @topic") == ['{"republished": 1}']
    append_parquet_file(tmp_path / "feed", FEED_LINES, lines[2:])
    (report,) = map(
        json.loads, run(f"recover @feed @topic @tables @progress {AS_OF_ARG}")
    )
    assert list(report.values()) == ["a.example", 1, 1, 2, 2, 3, 0, 0]
    run("migrate @topic @tables")
    migrated_df = USER_PAGES.open(spark, location).read()
    assert collect_tuples(migrated_df, "page_id", "was_stored") == [
        (0, False),
        (1, True),
        (2, True),
    ]


def test_live_populates_all_eight_tables_from_one_topic(spark, tmp_path, location, run):
    events = [make_event(event_id=str(i), page_namespace=0) for i in range(4)]
    events.append(make_event(event_id="talk", title="Talk:Title", page_namespace=1))
    append_parquet_file(
        tmp_path / "topic",
        TOPIC_RECORDS,
        [make_record(event, i) for i, event in enumerate(events)],
    )
    run(f"live {' '.join(LIVE_TABLES)} @topic @tables @progress")
    has_rows = [
        not spec.open(spark, location).read().isEmpty()
        for spec, _ in LIVE_TABLES.values()
    ]
    assert has_rows == [True] * 8


def test_start_position_parses_keyword_timestamp_or_offsets():
    values = ["newest", "2024-01-30T21:00:00Z", "0=7,1=9"]
    assert list(map(start_position, values)) == [
        "newest",
        utc_time("30 21:00"),
        {0: 7, 1: 9},
    ]


def test_backfill_writes_all_history_tables(spark, odd_dir, location, run):
    run(f"backfill @tables --archive {input_path(odd_dir, 'page_events')}")
    assert not any(
        spec.open(spark, location).read().isEmpty() for spec in HISTORY_TABLES
    )


def test_query_file_output_matches_stdout(odd_dir, tmp_path, run):
    stdout_lines = run(f"query count_pages_by_domain --data {odd_dir}")
    assert run(f"query count_pages_by_domain --data {odd_dir} @output") == []
    files = (tmp_path / "output").glob("*.json")
    file_lines = [
        line for file in files for line in file.read_text("utf-8").splitlines()
    ]
    assert stdout_lines and sorted(file_lines) == sorted(stdout_lines)


@pytest.mark.parametrize(
    "command",
    ["read page 7 @tables", "statistics @topic @tables --as-of noon", "query x @data"],
)
def test_usage_error_prints_message_and_exits_with_code_2(run, capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2 and "error" in capsys.readouterr().err


def test_help_lists_every_query_with_its_docstring(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )
