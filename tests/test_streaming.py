"""Tests for streaming jobs with restarts, replayed micro-batches and out-of-order data."""

from __future__ import annotations

from contextlib import closing
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from pagetide.plans.catalog import QUERIES
from pagetide.plans.definitions import load_sql_definition
from pagetide.schemas import FEED_LINES, LOOKUP_REQUESTS, PAGE_EVENTS, TOPIC_RECORDS
from pagetide.serving.tables import PAGES, USERS, project_pages, read_serving_tables
from pagetide.sources.inputs import INPUT_SCHEMAS, read_input, stream_parquet
from pagetide.sources.topic import FolderTopic
from pagetide.statistics.refresh import run_statistics
from pagetide.statistics.summaries import list_entries
from pagetide.statistics.windows import window_bounds
from pagetide.streaming import (
    bursts,
    counters,
    dedupe,
    domain_counts,
    profiles,
    talk_pages,
)
from pagetide.streaming.ingest import run_ingest, start_ingest
from pagetide.streaming.landing import read_landed, start_landing
from pagetide.streaming.relay import start_relay
from pagetide.streaming.responses import RESPONSES, ResponseCache, start_response_stream
from pagetide.streaming.runner import await_queries
from pagetide.workspace import materialize
from tests.building import (
    utc_time,
    simulate_crash_before_commit,
    append_parquet_file,
    make_event,
    encode_payload,
    make_record,
)
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    collect_tuples,
)
from tests.odd_tables import make_edge_case_tables
from tests.watching import watched

TOPIC_JOBS = {
    "stream_dedupe_events": (dedupe.start_dedupe, dedupe.DISTINCT_EVENTS),
    "stream_hourly_pages": (counters.start_hourly_pages, counters.LIVE_HOURLY_PAGES),
    "stream_bot_windows": (counters.start_bot_windows, counters.LIVE_BOT_PAGES),
    "stream_top_users": (counters.start_top_users, counters.LIVE_TOP_USERS),
    "stream_user_profiles": (profiles.start_profiles, profiles.USER_PROFILES),
}
ARCHIVE_JOBS = {
    "stream_burst_alerts": (bursts.start_burst_alerts, bursts.BURST_ALERTS),
    "stream_talk_page_pairs": (
        talk_pages.start_talk_page_pairs,
        talk_pages.TALK_PAGE_PAIRS,
    ),
}


@pytest.fixture
def interrupted(spark, tmp_path, runner):
    """Run a job on an edge-case table in three out-of-order batches, crashing in the second."""

    def run_with_crash(table_name: str, run_job) -> None:
        rows = make_edge_case_tables()[table_name]
        schema = INPUT_SCHEMAS[table_name]
        for batch_index in range(3):
            path = append_parquet_file(
                tmp_path / table_name, schema, rows[batch_index::3]
            )
            run_job(stream_parquet(spark, path, schema))
            if batch_index == 1:
                simulate_crash_before_commit(runner)

    return run_with_crash


@pytest.fixture
def assert_is(odd_dir):
    """Assert that a DataFrame matches the named SQL query run on the full edge-case tables."""
    return lambda df, name: assert_same_rows(
        collect_dicts(df), run_sql(load_sql_definition(name), odd_dir)
    )


@pytest.fixture
def topic_with(spark, tmp_path):
    """Append records to a topic and return it as a stream."""
    return lambda *rows: FolderTopic(
        spark, append_parquet_file(tmp_path / "t", TOPIC_RECORDS, rows)
    ).stream()


@pytest.mark.parametrize("name", TOPIC_JOBS | ARCHIVE_JOBS)
def test_live_tables_recover_from_crash(
    spark, location, runner, interrupted, assert_is, name
):
    start_query, spec = (TOPIC_JOBS | ARCHIVE_JOBS)[name]
    source = "topic_records" if name in TOPIC_JOBS else "page_events"
    interrupted(source, lambda df: await_queries(start_query(df, location, runner)))
    assert_is(spec.open(spark, location).read().drop("event_key"), name)


def test_ingest_recovers_from_crash_with_compaction(
    spark, odd_dir, location, runner, interrupted, assert_is
):
    USERS.seed(read_input(spark, odd_dir, "stored_users"), location)
    PAGES.seed(read_input(spark, odd_dir, "stored_pages"), location)

    def ingest_and_compact(records_df) -> None:
        run_ingest(records_df, location, runner)
        PAGES.spec.open(spark, location).compact()

    interrupted("topic_records", ingest_and_compact)
    assert_is(USERS.read(spark, location), "ingest_users_stream")
    assert_is(PAGES.read(spark, location), "ingest_pages_stream")


@pytest.mark.parametrize("name", ["run_stream_ingest", "ingest_from_newest_record"])
def test_multi_file_topic_is_ingested_without_copying(spark, tmp_path, assert_is, name):
    for file_index in range(3):
        rows = make_edge_case_tables()["topic_records"][file_index::3]
        append_parquet_file(tmp_path / "topic_records.parquet", TOPIC_RECORDS, rows)
    with watched(spark) as metrics:
        assert_is(QUERIES[name](spark, str(tmp_path)), name)
    write_plans = [
        plan for plan in metrics.plans if "InsertIntoHadoopFsRelation" in plan
    ]
    assert write_plans and not [plan for plan in write_plans if "payload" in plan]


def test_domain_counts_recover_from_crash(
    spark, odd_dir, location, runner, interrupted, assert_is
):
    pages_df = read_input(spark, odd_dir, "stored_pages")
    interrupted(
        "topic_records",
        lambda df: await_queries(
            domain_counts.start_domain_counts(df, pages_df, location, runner)
        ),
    )
    counts_table = domain_counts.DOMAIN_PAGE_COUNTS.open(spark, location)
    assert_is(counts_table.read(), "stream_domain_page_counts")


def test_responses_are_written_exactly_once(
    spark, odd_dir, location, runner, interrupted, assert_is
):
    pages_df, users_df = (
        read_input(spark, odd_dir, f"stored_{name}") for name in ("pages", "users")
    )

    def process_requests(requests_df) -> None:
        with closing(ResponseCache(lambda: pages_df, lambda: users_df)) as cache:
            await_queries(start_response_stream(requests_df, cache, location, runner))

    interrupted("lookup_requests", process_requests)
    assert_is(RESPONSES.open(spark, location).read(), "answer_lookups_as_json")


def test_landed_events_are_complete_and_produce_correct_statistics(
    spark, tmp_path, location, runner, interrupted, assert_is
):
    path = str(tmp_path / "events")
    as_of = utc_time("31 02:30")
    interrupted(
        "topic_records", lambda df: await_queries(start_landing(df, path, runner))
    )
    assert collect_tuples(
        read_landed(spark, path), "record_partition", "record_offset"
    ) == sorted(
        (row["record_partition"], row["record_offset"])
        for row in make_edge_case_tables()["topic_records"]
    )
    recent_df = read_landed(spark, path, window_bounds(as_of))
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(recent_df)
    run_statistics(recent_df, location, as_of)
    assert_is(list_entries(spark, location), "run_batch_statistics")


def test_ingest_creates_both_tables_and_reports_skipped_counts(
    spark, location, runner, topic_with
):
    sent_at = utc_time("30 22:00")
    initial_df = topic_with(
        make_record(make_event(name="Later", page_id=None), 5),
        make_record(make_event(user=None, page_id=8, title="Guest's"), 6),
        make_record("not an event", 7),
        make_record(make_event(page_id="n/a", name=None), 8),
    )
    assert run_ingest(initial_df, location, runner) == {"users": 2, "pages": 3}
    late_df = topic_with(
        make_record(make_event(name="Earlier", page_id=7, page_namespace=2**31), 4)
    )
    assert run_ingest(late_df, location, runner) == {"users": 0, "pages": 0}
    assert collect_tuples(read_serving_tables(spark, location)) == [
        ("pages", 7, None, "a.example", None, None, None, "Title", None),
        ("pages", 8, None, "a.example", None, None, None, "Guest's", None),
        ("users", 1, sent_at, None, "Later", 7, None, None, None),
    ]


def test_ingest_stops_on_write_failure_and_completes_on_restart(
    spark, location, runner, topic_with
):
    def project_pages_with_error(events_df, *args):
        return project_pages(events_df, *args).filter(
            "assert_true(id < 0, 'disk full') IS NULL"
        )

    records_df = topic_with(make_record(make_event(), 0))
    with pytest.raises(StreamingQueryException, match="disk full"):
        run_ingest(
            records_df,
            location,
            runner,
            [USERS, replace(PAGES, project=project_pages_with_error)],
        )
    assert not spark.streams.active
    assert collect_tuples(PAGES.read(spark, location)) == []
    run_ingest(records_df, location, runner)
    assert collect_tuples(read_serving_tables(spark, location), "table_name") == [
        ("pages",),
        ("users",),
    ]


def test_running_ingest_processes_new_records(spark, location, runner, topic_with):
    query = start_ingest(
        topic_with(), location, replace(runner, every="100 milliseconds"), [PAGES]
    )
    try:
        for page_id in (1, 2):
            topic_with(make_record(make_event(page_id=page_id), page_id))
            query.processAllAvailable()
            assert PAGES.read(spark, location).count() == page_id
    finally:
        query.stop()


def test_relay_and_ingest_run_concurrently_from_empty_feed(
    spark, tmp_path, location, runner
):
    interval_runner = replace(runner, every="100 milliseconds")
    feed_path = tmp_path / "feed"
    lines_df = stream_parquet(
        spark, append_parquet_file(feed_path, FEED_LINES, []), FEED_LINES
    )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    skipped_counts = []
    relay_query = start_relay(lines_df, topic, interval_runner)
    ingest_query = start_ingest(
        topic.stream(),
        location,
        interval_runner,
        [PAGES],
        lambda _, count: skipped_counts.append(count),
    )
    try:
        lines = enumerate(
            ["data: oops", f"data: {encode_payload(make_event(page_id=7)).decode()}"]
        )
        append_parquet_file(
            feed_path,
            FEED_LINES,
            [(line_id, 1, utc_time("30 22:00"), text) for line_id, text in lines],
        )
        relay_query.processAllAvailable()
        ingest_query.processAllAvailable()
    finally:
        relay_query.stop()
        ingest_query.stop()
    assert collect_tuples(PAGES.read(spark, location), "id") == [(7,)]
    assert skipped_counts == [0]


@pytest.mark.parametrize(
    ("name", "count", "windows"),
    [
        ("stream_hourly_pages", "created_pages", 1),
        ("stream_bot_windows", "records", 6),
        ("stream_top_users", "number_of_pages", 6),
    ],
)
def test_late_event_is_counted_after_future_dated_event(
    spark, location, runner, topic_with, name, count, windows
):
    start_query, spec = TOPIC_JOBS[name]
    for offset, time in enumerate(
        [utc_time("30 21:30").replace(year=2999), utc_time("01 10:30")]
    ):
        await_queries(
            start_query(
                topic_with(make_record(make_event(time), offset, sent=time)),
                location,
                runner,
            )
        )
    window_counts = collect_tuples(
        spec.open(spark, location).read(), "year(window_start)", count
    )
    assert window_counts == [(2024, 1)] * windows + [(2999, 1)] * windows


@pytest.fixture
def many_pages(spark):
    columns = ("'u' AS url", "'T' AS title", "'a.example' AS domain", "0 AS namespace")
    return materialize(spark.range(5000).selectExpr("id", *columns))


def test_domain_counts_shuffle_stored_pages_only_in_first_batch(
    spark, location, runner, topic_with, many_pages, as_if_large
):
    for offset, page_id in enumerate([7, 9000]):
        records_df = topic_with(make_record(make_event(page_id=page_id), offset))
        with watched(spark) as metrics:
            await_queries(
                domain_counts.start_domain_counts(
                    records_df, many_pages, location, runner
                )
            )
        assert (metrics.shuffled_rows < 50) == (offset > 0)
    counts_df = domain_counts.DOMAIN_PAGE_COUNTS.open(spark, location).read()
    assert collect_tuples(counts_df, "number_of_pages", "added_pages") == [(5001, 1)]


def test_response_cache_is_built_once_per_table_version(
    spark, tmp_path, location, runner, many_pages, as_if_large
):
    PAGES.seed(many_pages, location)
    user_columns = (
        "'Ada' AS name",
        "id AS page_id",
        "timestamp_seconds(id) AS ingest_ts",
    )
    users_df = materialize(spark.range(5000).selectExpr("id", *user_columns))
    with closing(
        ResponseCache(lambda: PAGES.read(spark, location), lambda: users_df)
    ) as cache:

        def measure_shuffled_rows(*requests: tuple) -> int:
            rows = [
                (request_id, utc_time("31 02:30"), *fields)
                for request_id, *fields in requests
            ]
            path = append_parquet_file(tmp_path / "requests", LOOKUP_REQUESTS, rows)
            with watched(spark) as metrics:
                stream_df = stream_parquet(spark, path, LOOKUP_REQUESTS)
                await_queries(start_response_stream(stream_df, cache, location, runner))
            return metrics.shuffled_rows

        assert measure_shuffled_rows((0, "domain", "a.example")) > 5000
        assert measure_shuffled_rows((1, "user", "7"), (2, "page", "9000")) < 50
        PAGES.spec.open(spark, location).replace(
            PAGES.spec.open(spark, location).read().limit(3)
        )
        measure_shuffled_rows((3, "domain", "a.example"))
    assert collect_tuples(RESPONSES.open(spark, location).read()) == [
        (0, 200, '{"domain":"a.example","number_of_pages":5000}'),
        (1, 200, '{"pages_ids":[7]}'),
        (2, 404, None),
        (3, 200, '{"domain":"a.example","number_of_pages":3}'),
    ]


@pytest.mark.parametrize("name", ARCHIVE_JOBS)
def test_small_batch_does_not_shuffle_historical_data(
    spark, tmp_path, location, runner, name
):
    start_query, _ = ARCHIVE_JOBS[name]
    for record_ids in (range(2000), [2000]):
        events = (
            make_event(
                event_id=str(i),
                record_id=i,
                page_namespace=0,
                ingest_ts=utc_time("30 22:00"),
            )
            for i in record_ids
        )
        stream_df = stream_parquet(
            spark, append_parquet_file(tmp_path / "a", PAGE_EVENTS, events), PAGE_EVENTS
        )
        with watched(spark) as metrics:
            await_queries(start_query(stream_df, location, runner))
    assert 0 < metrics.shuffled_rows < 10


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("earliest", [0, 1, 2, 3]),
        ("newest", [3]),
        ({0: 2}, [2, 3]),
        (utc_time("30 21:00"), [1, 2, 3]),
    ],
)
def test_ingest_uses_start_position_then_resumes_from_checkpoint(
    spark, tmp_path, location, runner, start, expected
):
    times = [
        utc_time("30 20:00"),
        utc_time("30 21:00"),
        utc_time("30 20:30"),
        utc_time("30 19:00"),
    ]
    records = [
        make_record(make_event(page_id=offset), offset, time)
        for offset, time in enumerate(times)
    ]
    for batch in (records[:3], records[3:]):
        topic = FolderTopic(
            spark, append_parquet_file(tmp_path / "topic", TOPIC_RECORDS, batch)
        )
        run_ingest(topic.stream(start, 1, runner.progress), location, runner, [PAGES])
    assert collect_tuples(PAGES.read(spark, location), "id") == [
        (page_id,) for page_id in expected
    ]
    assert topic.read().count() == 4


def test_stateful_query_uses_rocksdb_and_preserves_session_config(
    spark, location, runner, topic_with
):
    original_conf = spark.conf.getAll
    query = counters.start_top_users(
        topic_with(make_record(make_event(), 0)), location, runner
    )
    await_queries(query)
    (state,) = query.lastProgress.stateOperators
    assert state.numShufflePartitions == 8 and "rocksdbPutCount" in state.customMetrics
    assert spark.conf.getAll == original_conf


def test_query_failure_stops_other_queries(spark, runner, topic_with):
    records_df = topic_with(make_record(make_event(), 0))
    interval_runner = replace(runner, every="1 second")
    healthy_query = interval_runner.each_batch(
        "healthy", records_df, lambda batch_df, label: None
    )
    failing_query = interval_runner.each_batch(
        "failing", records_df, lambda batch_df, label: 1 / 0
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        await_queries(healthy_query, failing_query)
    assert not spark.streams.active


def test_burst_window_duration_must_divide_day_evenly(location, runner, topic_with):
    with pytest.raises(ValueError, match="whole number of windows"):
        bursts.start_burst_alerts(
            topic_with(), location, runner, utc_time("30 00:07") - utc_time("30 00:00")
        )
