"""Tests for data quality checks on the topic and archive. The invalid records are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from pagetide.plans.definitions import load_sql_definition
from pagetide.quality.archive import ingest_lag, missed_by_hourly_runs
from pagetide.quality.drift import detect_schema_drift
from pagetide.quality.gaps import find_offset_gaps
from pagetide.quality.validation import quarantine_records, with_rejection_reasons
from pagetide.sources.inputs import read_input
from tests.building import archive, utc_time, make_event, records, settings
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    collect_tuples,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def test_all_rejection_reasons_are_listed_in_order(spark):
    validated = with_rejection_reasons(
        records(
            spark,
            make_event(user=None, page_id="007", page_namespace=None, unheard_of=1),
            make_event(
                time="soon", domain=None, user="5", page_id=2**63, page_namespace=2**31
            ),
            make_event(user=1.0, page_namespace="0"),
            "[]",
        )
    )
    assert collect_tuples(validated, "record_offset", "reasons") == [
        (0, []),
        (1, ["bad_page_id", "no_domain", "bad_time", "bad_namespace", "bad_user_id"]),
        (2, ["bad_namespace", "bad_user_id"]),
        (3, ["broken_payload"]),
    ]


@pytest.mark.parametrize("broadcast_threshold", ["10MB", "-1"])
def test_union_of_accepted_and_quarantined_records_equals_input(
    spark, odd_dir, location, broadcast_threshold
):
    topic_records = read_input(spark, odd_dir, "topic_records")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        accepted, quarantine = quarantine_records(topic_records, location)
    valid_rows = collect_dicts(accepted.read())
    invalid_rows = collect_dicts(quarantine.read().drop("reasons"))
    assert valid_rows and invalid_rows
    assert_same_rows(valid_rows + invalid_rows, collect_dicts(topic_records))


@pytest.mark.parametrize("chunk_offsets", [1, 8])
def test_offset_gaps_are_found_across_chunks_without_reading_payloads(
    spark, odd_dir, chunk_offsets
):
    gaps = find_offset_gaps(read_input(spark, odd_dir, "topic_records"), chunk_offsets)
    assert "payload" not in get_physical_plan(gaps)
    assert_same_rows(
        collect_dicts(gaps), run_sql(load_sql_definition("topic_offset_gaps"), odd_dir)
    )


def test_schema_drift_distinguishes_types_and_inspects_one_nesting_level(spark):
    payloads = [
        {"page_id": 1, "meta": {"dt": None, "new": {"deep": 1}}},
        {"page_id": "1", "meta": []},
    ]
    drift = detect_schema_drift(
        records(spark, *payloads, {"Page_id": 1e30, "page_id": 2**70}, '{"cut": 1')
    )
    assert collect_tuples(drift, "path", "json_type", "declared", "records") == [
        ("Page_id", "number", False, 1),
        ("meta", "array", True, 1),
        ("meta", "object", True, 1),
        ("meta.dt", "null", True, 1),
        ("meta.new", "object", False, 1),
        ("page_id", "number", True, 2),
        ("page_id", "string", True, 1),
    ]


def test_schema_drift_counts_records_once_with_duplicate_keys_and_json_like_strings(
    spark,
):
    duplicate_keys = '{"a": 1, "a": 2, "meta": {"x": true, "x": false}}'
    json_like_fields = {
        '"': '\\"' * 50_000,
        "": "{}",
        "meta": '{"x": 1}',
        "performer": [{"x": 1}],
    }
    drift = detect_schema_drift(records(spark, duplicate_keys, json_like_fields))
    assert collect_tuples(drift, "path", "json_type", "records") == [
        ("", "string", 1),
        ('"', "string", 1),
        ("a", "number", 1),
        ("meta", "object", 1),
        ("meta", "string", 1),
        ("meta.x", "boolean", 1),
        ("performer", "array", 1),
    ]


def test_hourly_run_cutoffs_are_inclusive(spark):
    ingest_times = [
        utc_time("30 10:00"),
        utc_time("30 11:00"),
        utc_time("30 11:00") + ONE_MICROSECOND,
        utc_time("30 16:00"),
    ]
    events = [
        make_event(utc_time("30 10:30"), ingest_ts=time)
        for time in [*ingest_times, utc_time("30 16:00") + ONE_MICROSECOND]
    ]
    report = missed_by_hourly_runs(
        archive(spark, *events, make_event(utc_time("30 10:00")))
    )
    assert collect_tuples(report) == [(utc_time("30 10:00"), 6, 1, 2, 2, 1)]


def test_ingest_lag_is_rounded_down(spark):
    ingest_ts = utc_time("30 22:00")
    lags = ingest_lag(
        archive(
            spark,
            make_event(ingest_ts + ONE_MICROSECOND),
            make_event(ingest_ts - 1999 * ONE_MICROSECOND),
            make_event(None),
        )
    )
    assert collect_tuples(lags) == [(ingest_ts, 2, 1, -1, 1, 1, 1)]
