"""Tests for converting events between JSON and typed columns. Corrupted payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from random import Random

from pagetide.events.codec import decode_events, encode_events
from pagetide.events.creations import flatten_events
from pagetide.plans.catalog import QUERIES
from pagetide.plans.definitions import load_sql_definition
from pagetide.plans.feed import encode_events_to_topic
from pagetide.schemas import EVENT, EVENT_COLUMNS
from pagetide.sources.inputs import read_input
from tests.building import (
    archive,
    utc_time,
    make_event,
    encode_payload,
    make_record,
    records,
    write_inputs,
)
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    run_sql,
    collect_tuples,
)


def test_malformed_payload_yields_row_with_null_fields(spark):
    valid_json = encode_payload(make_event()).decode()
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        "null",
        "[]",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json[:60],
    ]
    malformed += [
        f"{valid_json}{valid_json}",
        f"{valid_json},{valid_json}",
        f"{valid_json} x",
        valid_json.replace('"', "'"),
    ]
    malformed += [
        '{"page_namespace": nope, "page_title": "T"}',
        '{"meta": {"id": }, "page_id": 1}',
    ]
    rows = collect_dicts(decode_events(records(spark, *malformed)))
    assert len(rows) == len(malformed)
    assert not [row["payload"] for row in rows if row["intact"]]
    assert {row[name] for row in rows for name in EVENT_COLUMNS} == {None}


def test_type_mismatch_nulls_only_affected_field(spark):
    event = make_event(
        time="unknown", user="hidden", bot="maybe", page_namespace={"a": [1]}, rev_len=5
    )
    columns = (
        "event_time",
        "user_id",
        "is_bot",
        "page_namespace",
        "domain",
        "user_name",
    )
    assert collect_tuples(
        flatten_events(records(spark, event), *columns, "rev_len", "intact")
    ) == [(None, None, None, None, "a.example", "Ada", 5, True)]


def test_string_field_accepts_only_strings_and_numbers(spark):
    values = [7, 10**21, "true", "[[Link]]", "{x}", "", True, [1], {"a": 1}]
    decoded_df = decode_events(
        records(spark, *(make_event(title=x, domain=x) for x in values))
    )
    expected = ["7", str(10**21), "true", "[[Link]]", "{x}", "", None, None, None]
    assert collect_tuples(decoded_df, "record_offset", "page_title", "meta.domain") == [
        (offset, text, text) for offset, text in enumerate(expected)
    ]


def test_number_in_string_field_preserves_original_format(spark):
    numbers = ["1.50", "1e3", "12345678901234567890.5", "-0", "0", "-1E+999", "7"]
    payloads = (
        f'{{"page_title": {n}, "meta": {{"domain": "{n}"}}, "rev_len": 5}}'
        for n in numbers
    )
    decoded_df = decode_events(records(spark, *payloads))
    assert collect_tuples(
        decoded_df, "record_offset", "page_title", "meta.domain", "rev_len"
    ) == [(offset, text, text, 5) for offset, text in enumerate(numbers)]


def test_array_element_with_wrong_type_is_null(spark):
    payload = (
        '{"performer": {"user_groups": ["a", true, {"k": 1}, "true", 1.50, null, []]}}'
    )
    assert collect_tuples(flatten_events(records(spark, payload), "user_groups")) == [
        (["a", None, None, "true", "1.50", None, None],)
    ]


def test_duplicate_key_does_not_bypass_type_check(spark):
    payload = (
        '{"page_title":true,"x":1,"x":2,"meta":{"domain":{"a":1}},"comment":"[[kept]]"}'
    )
    decoded_df = flatten_events(
        records(spark, payload), "page_title", "domain", "comment"
    )
    assert collect_tuples(decoded_df) == [(None, None, "[[kept]]")]


def test_bracket_injection_is_treated_as_malformed_by_every_job(spark, tmp_path):
    valid_json = encode_payload(
        make_event(page_id=7, event_id="e", page_namespace=0)
    ).decode()
    position = '[{"topic":"t","partition":0,"timestamp":5}]'
    templates = ['{}],"x":[1', '],"items":[{}', '{}]}},"x":{{"y":[1']
    payloads = [template.format(valid_json) for template in templates]
    lines = [
        *(f"data: {payload}" for payload in payloads),
        *(f"id: {t.format(position)}" for t in templates),
    ]
    input_dir = write_inputs(
        tmp_path,
        topic_records=[
            make_record(payload, offset) for offset, payload in enumerate(payloads)
        ],
        feed_lines=[(i, 1, utc_time("30 22:00"), line) for i, line in enumerate(lines)],
    )

    def run_query(name: str, *columns: str) -> list[tuple]:
        return collect_tuples(QUERIES[name](spark, input_dir), *columns)

    assert run_query("decode_topic_records", "page_id") == [(None,)] * 3
    assert run_query("relay_feed_to_topic", "published") == [(False,)] * 3
    assert run_query("validate_topic_records", "reasons") == [(["broken_payload"],)] * 3
    assert run_query("payload_schema_drift") == run_query("feed_resume_positions") == []


def test_timestamps_require_timezone_and_parse_as_instants(spark):
    cases = {
        "2024-01-30T21:15:00Z": utc_time("30 21:15"),
        "2024-01-31T02:45:00.123456+05:30": utc_time("30 21:15:00.123456"),
        "2024-01-30T21:15Z": utc_time("30 21:15"),
        "2024-01-30T22:15+01:00": utc_time("30 21:15"),
        "2024-01-30T21:15": None,
        "2024-01-30T21:15:00": None,
        "2024-01-30": None,
        "2024-02-30T21:15:00Z": None,
        1706649300: None,
    }
    decoded_df = decode_events(
        records(spark, *(make_event(time=time) for time in cases))
    )
    assert collect_tuples(decoded_df, "record_offset", "meta.dt") == list(
        enumerate(cases.values())
    )


def test_field_names_are_case_sensitive_and_empty_struct_is_not_null(spark):
    (row,) = collect_dicts(
        decode_events(records(spark, {"Page_Title": "T", "meta": {}, "$schema": "1"}))
    )
    assert (row["page_title"], row["performer"], row["schema_uri"]) == (None, None, "1")
    assert row["meta"] == dict.fromkeys(EVENT["meta"])


def make_corrupted_payloads(count: int) -> list[str]:
    """Generate fuzzed copies of one event by deleting, inserting or replacing a few characters."""
    rng = Random(5)
    valid_json = encode_payload(
        make_event(time=None, page_namespace=14, tags=[1, {"a": "\\"}], bot=True)
    ).decode()
    insertions = ["", "", *'{}[]",:\\ 0-.e', "{}", "[]", "null", '"x"', '"x":1,']
    brackets = [*"[]{},1", '],"x":[', '],"items":[', ']},"x":{"items":[']

    def mutate(text: str) -> str:
        start = rng.randrange(len(text) + 1)
        return (
            text[:start]
            + rng.choice(insertions)
            + text[start + rng.choice([0, 1, 2, 4]) :]
        )

    def wrap(text: str) -> str:
        affixes = ("".join(rng.choices(brackets, k=rng.randrange(4))) for _ in range(2))
        return text.join(affixes)

    duplicate_key_json = f'{{"x":1,"page_title":[],{valid_json[1:-1]},"x":2}}'
    payloads = (
        rng.choice([valid_json, duplicate_key_json, mutate(valid_json)])
        for _ in range(count)
    )
    return [rng.choice([mutate, mutate, wrap])(payload) for payload in payloads]


def reference_decode(payload: str) -> tuple:
    """Decode with ``json.loads`` into (intact, namespace, user ID, bot flag, page ID, title)."""
    try:
        event, stringified_event = json.loads(payload), json.loads(
            payload, parse_int=str, parse_float=str
        )
    except ValueError:
        event = stringified_event = None

    def get_field(parent, name: str, expected_type: type):
        value = parent.get(name) if isinstance(parent, dict) else None
        return value if type(value) is expected_type else None

    performer = get_field(event, "performer", dict)
    int_fields = get_field(event, "page_namespace", int), get_field(
        performer, "user_id", int
    )
    string_fields = get_field(stringified_event, "page_id", str), get_field(
        stringified_event, "page_title", str
    )
    return (
        isinstance(event, dict),
        *int_fields,
        get_field(performer, "user_is_bot", bool),
        *string_fields,
    )


def test_decoding_corrupted_payloads_matches_strict_parser(spark):
    payloads = make_corrupted_payloads(7500)
    columns = ("record_offset", "intact", "page_namespace", "user_id", "is_bot")
    rows = collect_tuples(
        flatten_events(records(spark, *payloads), *columns, "page_id", "page_title")
    )
    assert len(rows) == len(payloads)
    assert not [
        payloads[row[0]]
        for row in rows
        if row[1:] != reference_decode(payloads[row[0]])
    ]


def test_long_strings_are_not_truncated(spark):
    comment = "wörd " * 40_000
    assert collect_tuples(
        flatten_events(records(spark, make_event(comment=comment)), "comment")
    ) == [(comment,)]


def test_parses_only_requested_fields(spark):
    plan = get_physical_plan(
        flatten_events(records(spark, make_event()), "user_id").filter("user_id > 0")
    )
    assert plan.count("StructField(user_id") == 1
    assert "page_title" not in plan


def test_encode_decode_round_trip(spark, odd_dir):
    boundary_df = archive(
        spark,
        make_event(time=datetime(1, 1, 1, 0, 0, 0, 1, timezone.utc), record_id=-1),
        make_event(
            time=datetime.max.replace(tzinfo=timezone.utc),
            title="\x00\u2028",
            record_id=-2,
        ),
    )
    events_df = read_input(spark, odd_dir, "page_events").unionByName(boundary_df)
    decoded_df = decode_events(encode_events(events_df))
    assert_same_rows(
        collect_dicts(
            decoded_df.selectExpr(
                "record_offset AS record_id", "ingest_ts", *EVENT_COLUMNS
            )
        ),
        collect_dicts(events_df.distinct()),
    )


def test_publishes_each_archived_record_once_as_plain_json(spark, sample_dir):
    rows = collect_dicts(encode_events_to_topic(spark, sample_dir))
    assert {tuple(json.loads(row.pop("payload"))) for row in rows} == {tuple(EVENT)}
    assert_same_rows(
        rows, run_sql(load_sql_definition("ground_truth/archived_records"), sample_dir)
    )
