"""Tests for hourly statistics: windows, ranked lists, reruns, catch-up runs and backfills."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pagetide.events.creations import flatten_events
from pagetide.events.prefilter import prefilter_by_time_range
from pagetide.functions.clock import HOUR
from pagetide.functions.clock import HOUR, MINUTE
from pagetide.sources.inputs import read_input
from pagetide.statistics import backfill
from pagetide.statistics.creators import TOP_USER_COLUMNS, top_users
from pagetide.statistics.refresh import (
    catch_up,
    get_last_finished_run,
    run_statistics,
    write_stats,
)
from pagetide.statistics.tables import (
    BOT_PAGES,
    BUSIEST_USERS,
    HOURLY_PAGES,
    STATISTICS,
)
from pagetide.statistics.windows import Windows, filter_window, window_bounds
from tests.building import archive, utc_time, make_event, records
from tests.comparing import collect_dicts, get_physical_plan, collect_tuples

AS_OF = utc_time("31 02:30")


def lists(spark, location, statistic) -> dict:
    """Return a statistics table's entry lists, keyed by ``(time_start, time_end)``."""
    return {
        (row["time_start"], row["time_end"]): [
            tuple(e.values()) for e in row[statistic.entries]
        ]
        for row in collect_dicts(statistic.read(spark, location))
    }


def read_statistics_tables(spark, location) -> list:
    return [collect_tuples(statistic.read(spark, location)) for statistic in STATISTICS]


def test_window_covers_last_six_full_hours():
    assert (
        window_bounds(AS_OF)
        == window_bounds(utc_time("31 02:00"))
        == (utc_time("30 20:00"), utc_time("31 02:00"))
    )
    assert Windows.of_runs(utc_time("30 00:00"), AS_OF).span == (
        utc_time("29 18:00"),
        utc_time("31 02:00"),
    )
    with pytest.raises(ValueError, match="before the first"):
        Windows.of_runs(AS_OF, utc_time("30 00:00"))
    with pytest.raises(ValueError, match="at least one hour"):
        Windows(hours=0)


def test_window_filter_is_pushed_down_to_scan(spark, odd_dir):
    events_df = flatten_events(
        read_input(spark, odd_dir, "page_events"), "event_time", "domain"
    )
    plan = get_physical_plan(filter_window(events_df, AS_OF))
    assert "GreaterThan(meta.dt" in plan and "LessThan(meta.dt" in plan
    assert "ReadSchema: struct<meta:struct<dt:timestamp,domain:string>>" in plan


def test_prefilter_drops_only_records_definitely_outside_window(spark):
    in_window = [
        make_event("2024-01-30T20:00:00.001Z"),
        make_event("2024-01-31T01:59:59Z"),
        make_event("2024-01-30T13:00:00-08:00"),
        make_event("02024-01-30T21:00:00Z"),
        '{"meta": {"dt" \n:\t "2024-01-30T21:00:00Z"}}',
        r'{"meta": {"dt": "2024-01-30T\u00321:00:00Z"}}',
        r'{"meta": {"\u0064t": "2024-01-30T21:00:00Z"}}',
        r'{"meta": {"d\u0074": "2024-01-30T21:00:00Z"}}',
        '{"dt": "2020-01-01T00:00:00Z", "meta": {"dt": "2024-01-30T21:00:00Z"}}',
    ]
    out_of_window = [
        make_event("2024-01-30T19:59:59.999Z"),
        make_event("2024-01-31T21:00:00Z"),
        make_event(None),
        None,
    ]
    topic_df = records(spark, *in_window, *out_of_window)
    expected = [(offset,) for offset in range(len(in_window))]
    parsed_df = filter_window(
        flatten_events(topic_df, "record_offset", "event_time"), AS_OF
    )
    assert collect_tuples(parsed_df, "record_offset") == expected
    assert (
        collect_tuples(
            prefilter_by_time_range(topic_df, *window_bounds(AS_OF)), "record_offset"
        )
        == expected
    )


@pytest.mark.parametrize("hours", [1, 30, 9000])
def test_prefilter_is_consistent_across_window_lengths(spark, hours):
    start, end = window_bounds(AS_OF, hours)
    times = [
        bound + step * HOUR
        for bound in (start, end)
        for step in (-9000, -25, -1, 0, 1, 800)
    ]
    topic_df = records(
        spark, *(make_event(f"{time:%Y-%m-%dT%H}:30:00Z") for time in times)
    )
    assert collect_tuples(
        prefilter_by_time_range(topic_df, start, end), "record_offset"
    ) == [(offset,) for offset, time in enumerate(times) if start <= time <= end]


def test_run_aggregates_window_spanning_midnight(spark, location):
    topic_df = records(
        spark,
        *(
            make_event(time)
            for time in (utc_time("30 20:00"), utc_time("31 02:00"), None)
        ),
        make_event(utc_time("30 23:00"), "b.example", 2, "Old", True, "Z"),
        make_event(utc_time("30 23:59"), "b.example", 2, "New", True, "B"),
        make_event(utc_time("30 23:59"), "a.example", 2, "Alias", False, "A"),
        make_event(utc_time("31 00:30"), "c.example", 2, None, None, None),
        make_event(utc_time("31 00:30"), None, None, "192.0.2.1", False, "Guest"),
    )
    run_statistics(topic_df, location, AS_OF)
    assert lists(spark, location, HOURLY_PAGES) == {
        ("23", "24"): [("b.example", 2), ("a.example", 1)],
        ("0", "1"): [("c.example", 1), (None, 0)],
    }
    assert lists(spark, location, BOT_PAGES) == {
        ("20", "2"): [
            ("b.example", 2),
            ("a.example", 0),
            (None, 0),
            ("c.example", None),
        ]
    }
    assert lists(spark, location, BUSIEST_USERS) == {
        ("20", "2"): [(2, "New", 4, ["Z", "A", "B"]), (None, "192.0.2.1", 0, ["Guest"])]
    }


def test_run_without_events_writes_empty_window(spark, location):
    run_statistics(records(spark, "not an event"), location, AS_OF)
    assert [lists(spark, location, statistic) for statistic in STATISTICS] == [
        {},
        {("20", "2"): []},
        {("20", "2"): []},
    ]


def test_top_users_breaks_ties_by_lowest_id_and_keeps_all_titles(spark):
    top_user_events = [
        make_event(utc_time("30 20:01") + i * MINUTE / 3, user=99, title=str(i))
        for i in range(1000)
    ]
    events_df = archive(
        spark,
        *reversed(top_user_events),
        *(make_event(user=user) for user in range(30, 0, -1)),
    )
    top_users_df = top_users(
        flatten_events(events_df, *TOP_USER_COLUMNS), Windows.of_run(AS_OF)
    )
    rows = collect_tuples(top_users_df, "list_position", "user_id", "page_titles")
    assert [row[:2] for row in rows] == list(enumerate([99, *range(1, 20)], 1))
    assert rows[0][2] == [str(i) for i in range(1000)]


def test_rerun_after_partial_failure_matches_clean_run(spark, tmp_path):
    def raise_disk_full(*_):
        raise OSError("no space left")

    topic_df = records(
        spark, make_event(bot=True), make_event(utc_time("31 01:10"), user=2)
    )
    clean_path = str(tmp_path / "clean")
    retry_path = str(tmp_path / "retried")
    run_statistics(topic_df, clean_path, AS_OF)
    with pytest.raises(OSError):
        failing_stats = [HOURLY_PAGES, replace(BOT_PAGES, lists=raise_disk_full)]
        write_stats(topic_df, retry_path, Windows.of_run(AS_OF), failing_stats)
    run_statistics(topic_df, retry_path, AS_OF)
    assert read_statistics_tables(spark, retry_path) == read_statistics_tables(
        spark, clean_path
    )


def test_incremental_catch_up_matches_hourly_runs(spark, tmp_path):
    times = [
        "30 17:00",
        "30 18:00",
        "30 19:00",
        "30 19:30",
        "30 20:00",
        "30 20:10",
        "30 23:00",
    ]
    topic_df = records(
        spark, *(make_event(utc_time(time), title=time, bot=True) for time in times)
    )
    first_run = utc_time("30 23:00")
    hourly_path = str(tmp_path / "hourly")
    catch_up_path = str(tmp_path / "caught_up")
    for hour_offset in range(4):
        run_statistics(topic_df, hourly_path, first_run + hour_offset * HOUR)

    assert get_last_finished_run(spark, catch_up_path) is None
    assert catch_up(topic_df, catch_up_path, first_run, utc_time("31 00:00")) == 2
    assert get_last_finished_run(spark, catch_up_path) == utc_time("31 00:00")
    assert catch_up(topic_df, catch_up_path, first_run, AS_OF) == 2
    assert catch_up(topic_df, catch_up_path, first_run, AS_OF) == 0
    assert read_statistics_tables(spark, catch_up_path) == read_statistics_tables(
        spark, hourly_path
    )


@pytest.mark.parametrize(
    "job",
    [
        backfill.backfill_hourly_pages,
        backfill.backfill_bot_windows,
        backfill.backfill_top_users,
    ],
)
def test_backfill_overwrites_only_recomputed_windows(spark, tmp_path, job):
    unchanged_event = make_event(utc_time("10 05:30"))
    stale_events = [
        make_event(utc_time("11 05:30"), domain, user)
        for user, domain in enumerate(["x", "y"])
    ]
    corrected_event = make_event(utc_time("11 05:30"), "z", 7)
    job(archive(spark, unchanged_event, *stale_events), str(tmp_path / "rerun"))
    rerun_table = job(archive(spark, corrected_event), str(tmp_path / "rerun"))
    expected_table = job(
        archive(spark, unchanged_event, corrected_event), str(tmp_path / "fresh")
    )
    assert collect_tuples(rerun_table.read()) == collect_tuples(expected_table.read())
