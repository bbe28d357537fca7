"""Edge-case tests for queries, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from pagetide.plans.catalog import QUERIES
from tests.building import (
    utc_time,
    make_event,
    encode_payload,
    make_record,
    write_inputs,
)
from tests.comparing import collect_tuples

SENT_AT = utc_time("30 22:00")


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given tables, assigning IDs to ``events`` and offsets to ``payloads``."""

    def run_query(name: str, events=(), payloads=(), **tables):
        page_events = (
            {"record_id": i, "ingest_ts": SENT_AT, **event}
            for i, event in enumerate(events)
        )
        topic_records = (
            make_record(payload, offset) for offset, payload in enumerate(payloads)
        )
        inputs = {"page_events": page_events, "topic_records": topic_records, **tables}
        return QUERIES[name](spark, write_inputs(tmp_path, **inputs))

    return run_query


def test_creator_mix_rollup_distinguishes_null_keys_from_totals(query):
    events = [
        make_event(domain="a", bot=True, page_namespace=0, page_is_redirect=True),
        make_event(domain="a", bot=None, page_namespace=0),
        make_event(domain="a", performer=None),
        make_event(domain=None, user=2, page_namespace=0),
    ]
    assert collect_tuples(query("creator_mix_rollup", events)) == [
        ("all", None, None, 4, 1, 2, 1, 1, 2),
        ("domain", None, None, 1, 0, 1, 0, 0, 1),
        ("domain", "a", None, 3, 1, 1, 1, 1, 1),
        ("namespace", None, 0, 1, 0, 1, 0, 0, 1),
        ("namespace", "a", None, 1, 0, 0, 1, 0, 0),
        ("namespace", "a", 0, 2, 1, 1, 0, 1, 1),
    ]


def test_page_is_counted_once_per_distinct_user_group(query):
    def make_member_event(groups, **performer) -> dict:
        return make_event(domain="a", performer={"user_groups": groups, **performer})

    events = [
        make_member_event(["user", "user", None, "User"], user_id=1, user_is_bot=True),
        make_member_event(["user"]),
        make_member_event([]),
        make_member_event(None),
    ]
    assert collect_tuples(query("user_group_activity", events)) == [
        ("a", "User", 1, 1, 1, 0.25),
        ("a", "user", 2, 1, 1, 0.5),
    ]


def test_spike_threshold_includes_exactly_four_times_the_mean(query):
    def make_events(domain: str, time: str, user_ids: list) -> list[dict]:
        return [make_event(utc_time(time), domain, user_id) for user_id in user_ids]

    events = make_events("even", "10 00:00", [1] * 30) + make_events(
        "even", "11 00:59", [9, 9, 3, 3, None]
    )
    events += make_events("short", "10 00:00", [1] * 31) + make_events(
        "short", "11 00:00", [1] * 5
    )
    events += make_events("early", "10 23:59", [1] * 9) + make_events(
        "few", "12 00:00", [1] * 4
    )
    events += make_events("guests", "12 00:00", [None] * 5)
    assert collect_tuples(query("domain_hour_spikes", events)) == [
        ("even", utc_time("11 00:00"), 5, 30, 3),
        ("guests", utc_time("12 00:00"), 5, 0, None),
    ]


def test_domain_overlap_matches_registered_non_bot_users_by_name(query):
    creators = [
        ("a", "Ada"),
        ("a", "Ada"),
        ("a", "Bo"),
        ("B", "Ada"),
        ("B", "Cy"),
        ("c", "ada"),
    ]
    events = [
        make_event(domain=domain, name=name, user=i)
        for i, (domain, name) in enumerate(creators)
    ]
    events += [
        make_event(domain="c", name="Bo", bot=True),
        make_event(domain="c", name="Cy", user=None),
    ]
    assert collect_tuples(query("domain_creator_overlap", events)) == [
        ("B", "a", 2, 2, 1, 1 / 3)
    ]


def test_daily_share_denominator_includes_users_outside_top_n(query):
    events = [
        make_event(utc_time("10 23:59"), "a", user_id) for user_id in range(1, 23)
    ]
    events += [
        make_event(utc_time("10 23:59"), "a", 22, "Zed"),
        make_event(utc_time("10 23:59:30"), "a", 22, None),
    ]
    events += [
        make_event(utc_time("11 00:00"), "a", 22),
        make_event(utc_time("10 12:00"), "a", None),
    ]
    first_day_rows = [
        (date(2024, 1, 10), "a", i + 1, i, "Ada", 1, 1 / 24) for i in range(1, 20)
    ]
    assert collect_tuples(query("top_users_per_domain", events)) == [
        (date(2024, 1, 10), "a", 1, 22, "Zed", 3, 3 / 24),
        *first_day_rows,
        (date(2024, 1, 11), "a", 1, 22, "Ada", 1, 1.0),
    ]


def test_retention_counts_calendar_days(query):
    activity = [
        ("10 23:59", 1),
        ("11 00:00", 1),
        ("11 05:00", 1),
        ("10 00:00", 2),
        ("13 01:00", 3),
    ]
    events = [make_event(utc_time(time), user=user_id) for time, user_id in activity]
    events.append(make_event(utc_time("10 01:00"), user=3, bot=True))
    assert collect_tuples(query("creator_retention", events)) == [
        (date(2024, 1, 10), 0, 2, 2, 1.0),
        (date(2024, 1, 10), 1, 1, 2, 0.5),
        (date(2024, 1, 13), 0, 1, 1, 1.0),
    ]


def test_recreated_title_requires_distinct_page_ids(query):
    events = [
        make_event(utc_time("10 01:00"), "a", page_id="7"),
        make_event(None, "a", page_id="07", name=None),
        make_event(utc_time("12 01:00"), "a", page_id="7", name="Bo"),
        make_event(domain="a", title="title", page_id="8"),
        make_event(domain="a", title="title", page_id="8"),
        make_event(domain="a", title="title", page_id=None),
    ]
    assert collect_tuples(query("recreated_titles", events)) == [
        ("a", "Title", 2, 2, utc_time("10 01:00"), utc_time("12 01:00"))
    ]


def test_page_is_stale_only_when_non_null_topic_value_differs(query):
    stored_pages = [(page_id, "u", "Title", "a", None) for page_id in (1, 2, 9)]
    events = [
        make_event(domain="a", page_id=1, title=None),
        make_event(domain="a", page_id=2, title="New", page_namespace=0),
        make_event(domain="a", page_id=2, title=None, page_namespace=2**31),
        make_event(domain="A", page_id=1),
    ]
    assert collect_tuples(
        query("reconcile_pages_with_topic", payloads=events, stored_pages=stored_pages)
    ) == [
        (1, "A", "missing", []),
        (1, "a", "current", []),
        (2, "a", "stale", ["title", "namespace"]),
    ]


def test_key_collision_keeps_record_with_last_topic_position(query):
    records = [
        make_record(make_event(page_id=page_id), i)
        for i, page_id in enumerate([9, 3, 3, "n/a", 5])
    ]
    records += [make_record(make_event(page_id=5), 0, partition=1)]
    records += [
        make_record(make_event(user=2, domain=domain), 7 + i)
        for i, domain in enumerate("ab")
    ]
    assert collect_tuples(query("user_key_collisions", topic_records=records)) == [
        (1, SENT_AT, 5, 5, [3, 9])
    ]


PAGES_WITH_SHARED_ID = [
    (7, "u1", "T1", "Z", 0),
    (7, None, None, "b", None),
    (7, "u3", None, "a", 1),
]


def test_ambiguous_page_id_resolves_to_max_domain_by_code_point(query):
    pages = [*PAGES_WITH_SHARED_ID, (8, "u", "T", "a", 0)]
    assert collect_tuples(query("ambiguous_page_ids", stored_pages=pages)) == [
        (7, "Z", "T1", "b", 3),
        (7, "a", None, "b", 3),
    ]


def test_user_page_details_come_from_single_matching_row(query):
    users = [
        (user_id, "Ada", page_id, SENT_AT)
        for user_id, page_id in enumerate([7, 8, None])
    ]
    assert collect_tuples(
        query(
            "user_pages_with_details",
            stored_users=users,
            stored_pages=PAGES_WITH_SHARED_ID,
        )
    ) == [
        (0, SENT_AT, 7, 3, "b", None, None, None),
        (1, SENT_AT, 8, 0, None, None, None, None),
        (2, SENT_AT, None, 0, None, None, None, None),
    ]


def test_exported_list_keeps_nulls_and_duplicates_newest_first(query):
    creations = [
        (12, "29 23:59"),
        (31, "30 01:01"),
        (None, "30 01:00"),
        (12, "30 00:00"),
    ]
    users = [(7, None, page_id, utc_time(time)) for page_id, time in creations] + [
        (-1, None, None, SENT_AT)
    ]
    assert collect_tuples(query("export_user_page_lists", stored_users=users)) == [
        (-1, 1, '{"id":-1,"pages_ids":[null]}'),
        (7, 4, '{"id":7,"pages_ids":[31,null,12,12]}'),
    ]


def test_completeness_counts_null_structs_as_missing_but_not_empty_strings(query):
    events = [
        make_event(name=""),
        make_event(name="ada"),
        make_event(),
        make_event(performer=None),
    ]
    profile_df = query(
        "event_field_completeness",
        [*events, make_event(ingest_ts=utc_time("31 00:00"))],
    )
    assert profile_df.count() == 18
    assert collect_tuples(profile_df.filter("field = 'performer.user_text'")) == [
        (date(2024, 1, 30), "performer.user_text", 4, 1, 0.25, 3),
        (date(2024, 1, 31), "performer.user_text", 1, 0, 0.0, 1),
    ]


def test_deduplication_keeps_earliest_ingest_time_not_lowest_offset(query):
    records = [
        make_record(make_event(event_id="e", title="Later"), 0, utc_time("30 23:00")),
        make_record(make_event(event_id="e", title=None), 1),
        *(make_record(payload, 2 + i) for i, payload in enumerate(["{}", "{}", "{"])),
    ]
    deduplicated_df = query("stream_dedupe_events", topic_records=records)
    assert collect_tuples(deduplicated_df, "record_offset", "page_title") == [
        (1, None),
        (2, None),
        (3, None),
    ]


def test_record_is_late_only_when_delay_exceeds_six_hours(query):
    ingest_times = [
        utc_time("30 16:00"),
        utc_time("30 16:00:00.000001"),
        utc_time("30 09:00"),
    ]
    records = [
        make_record(make_event(utc_time("30 10:00"), "a"), i, time)
        for i, time in enumerate(ingest_times)
    ]
    counts_df = query("stream_hourly_pages", topic_records=records)
    assert collect_tuples(counts_df) == [(utc_time("30 10:00"), "a", 2, 1)]


def test_event_on_hour_boundary_falls_in_five_bot_windows(query):
    events = [
        make_event(utc_time("30 10:00"), "a", bot=False),
        make_event(utc_time("30 10:01"), None, bot=None),
    ]
    counts_df = query("stream_bot_windows", payloads=events)
    assert collect_tuples(
        counts_df, "domain", "window_start", "created_by_bots", "records"
    ) == [
        *((None, utc_time(f"30 {hour:02}:00"), None, 1) for hour in range(5, 11)),
        *(("a", utc_time(f"30 {hour:02}:00"), 0, 1) for hour in range(5, 10)),
    ]


def test_stream_top_users_keeps_twenty_and_breaks_ties_by_id(query):
    events = [make_event(user=user_id) for user_id in (*range(1, 22), None, None, None)]
    top_users_df = query(
        "stream_top_users", payloads=[*events, make_event(user=21, name="Zed")]
    )
    assert set(
        collect_tuples(
            top_users_df, "list_position", "user_id", "user_name", "number_of_pages"
        )
    ) == {
        (1, 21, "Zed", 2),
        *((user_id + 1, user_id, "Ada", 1) for user_id in range(1, 20)),
    }
    assert top_users_df.count() == 6 * 20


def test_stored_and_redelivered_pages_are_not_double_counted(query):
    pages = [
        ("a", 1, "30 01:00"),
        ("a", 2, "30 03:00"),
        ("a", 2, "30 02:00"),
        ("c", 1, "30 04:00"),
    ]
    records = [
        make_record(make_event(domain=domain, page_id=page_id), offset, utc_time(time))
        for offset, (domain, page_id, time) in enumerate(
            [*pages, ("d", "n/a", "30 05:00")]
        )
    ]
    stored_pages = [(1, None, None, domain, None) for domain in "ab"]
    assert collect_tuples(
        query(
            "stream_domain_page_counts",
            topic_records=records,
            stored_pages=stored_pages,
        )
    ) == [
        ("a", 2, 1, False, utc_time("30 02:00")),
        ("b", 1, 0, False, None),
        ("c", 1, 1, True, utc_time("30 04:00")),
    ]


def test_out_of_order_event_fills_only_null_profile_fields(query):
    newer = make_event(
        utc_time("30 12:00"),
        performer={"user_id": 1, "user_groups": [], "user_text": "New"},
    )
    older = make_event(utc_time("30 11:00"), name="Old", bot=True)
    older["performer"] |= {"user_groups": ["user"], "user_edit_count": 4}
    assert collect_tuples(
        query("stream_user_profiles", payloads=[newer, older, make_event(None)])
    ) == [(1, "New", True, [], 4, utc_time("30 11:00"), utc_time("30 12:00"), 2)]


def test_burst_alert_requires_five_distinct_events_in_one_window(query):
    def make_events(
        name: str, times: list[str], event_ids: str, bot: bool | None = None
    ) -> list[dict]:
        return [
            make_event(utc_time(t), "a", None, name, bot, event_id=i)
            for t, i in zip(times, event_ids)
        ]

    times = ["30 10:00", "30 10:01", "30 10:02", "30 10:03", "30 10:04"]
    events = make_events("Quick", [*times, "30 10:09:59"], "abcdea") + make_events(
        "Again", times, "fghii"
    )
    events += make_events("Slow", [*times[:4], "30 10:10"], "jklmn") + make_events(
        "Bot", times, "opqrs", True
    )
    assert collect_tuples(query("stream_burst_alerts", events)) == [
        (
            utc_time("30 10:00"),
            "a",
            "Quick",
            5,
            utc_time("30 10:00"),
            utc_time("30 10:09:59"),
        )
    ]


def test_talk_page_join_includes_one_day_boundary(query):
    times = ["10 11:59:59.999999", "10 12:00", "11 12:00", "11 12:00:00.000001"]
    article = make_event(
        utc_time("10 12:00"), title="A:B", page_namespace=0, record_id=0
    )
    events = [
        article,
        *(
            make_event(utc_time(time), title="Talk:A:B", page_namespace=1)
            for time in times
        ),
    ]
    events += [article, make_event(utc_time("10 13:00"), title="A:B", page_namespace=1)]
    pairs_df = query("stream_talk_page_pairs", events)
    assert collect_tuples(pairs_df, "article_record_id", "talk_record_id") == [
        (0, 2),
        (0, 3),
    ]


def test_migration_prefers_topic_over_stored_pages(query):
    users = [
        (1, "Old", page_id, utc_time(f"29 0{page_id or 0}:00"))
        for page_id in (1, 2, 3, 4, None)
    ]
    pages = [
        (page_id, None, None, domain, 0)
        for page_id, domain in zip((1, 2, 3, 4, 4), "xxxxy")
    ]
    events = [
        make_event(domain=domain, page_id=page_id)
        for domain, page_id in zip("aab", (1, 2, 2))
    ]
    migrated_df = query(
        "migrate_users_table", payloads=events, stored_users=users, stored_pages=pages
    )
    assert collect_tuples(
        migrated_df, "page_id", "domain", "name", "first_ingest_ts", "was_stored"
    ) == [
        (1, "a", "Ada", utc_time("29 01:00"), True),
        (2, None, "Old", utc_time("29 02:00"), True),
        (2, "a", "Ada", SENT_AT, False),
        (2, "b", "Ada", SENT_AT, False),
        (3, "x", "Old", utc_time("29 03:00"), True),
        (4, None, "Old", utc_time("29 04:00"), True),
    ]


def test_replayed_lookup_includes_records_ingested_at_request_time(query):
    before_ingest = utc_time("30 21:59:59.999999")
    lookups = [("page", "07"), ("user", "1"), ("domain", "b")]
    requests = [
        (time, *lookup) for lookup in lookups for time in (before_ingest, SENT_AT)
    ]
    requests += [
        (SENT_AT, "page", "-7"),
        (SENT_AT, "domain", ""),
        (SENT_AT, "other", None),
    ]
    responses_df = query(
        "replay_lookups_during_ingest",
        payloads=[
            make_event(domain="b", page_id=7, title=title) for title in ("Sent", None)
        ],
        stored_pages=[(7, None, "Stored", "a", 0)],
        stored_users=[(1, None, None, utc_time("31 00:00"))],
        lookup_requests=[
            (request_id, *request) for request_id, request in enumerate(requests)
        ],
    )
    assert [row[1:] for row in collect_tuples(responses_df)] == [
        (200, None, "a", "Stored"),
        (200, None, "b", "Sent"),
        (200, 1, None, None),
        (200, 2, None, None),
        (404, None, None, None),
        (200, 1, None, None),
        *((status, None, None, None) for status in (422, 422, 404)),
    ]


def test_recovery_reports_domains_with_no_recovered_pages(query):
    events = [
        make_event(domain="a", event_id="sent"),
        make_event(domain="a", event_id="lost", page_id=2, bot=True),
        make_event(utc_time("30 20:00"), "b", event_id="on the bound", page_id="n/a"),
        make_event(domain=None, event_id="nowhere"),
    ]
    lines = [
        (i, 1, SENT_AT, f"data: {encode_payload(event).decode()}")
        for i, event in enumerate(events * 2)
    ]
    assert collect_tuples(
        query("recover_dropped_events", payloads=events[:1], feed_lines=lines)
    ) == [
        ("a", 1, 1, 2, 1, 2, 0, 1),
        ("b", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_compaction_writes_one_sorted_file_per_table(query):
    records = [
        make_record(
            make_event(domain="abc"[i % 3], user=i % 2, page_id=i % 2),
            i,
            utc_time(f"30 1{i}:00"),
        )
        for i in range(6)
    ]
    compacted_df = query(
        "compact_serving_tables",
        topic_records=records,
        stored_users=[],
        stored_pages=[],
    )
    pages, users = (
        pq.read_table(urlparse(uri).path) for uri in sorted(compacted_df.inputFiles())
    )
    assert pages["id"].to_pylist() == users["id"].to_pylist() == [0, 0, 0, 1, 1, 1]
    assert "".join(pages["domain"].to_pylist()) == "cbacba"
    assert [time.hour for time in users["ingest_ts"].to_pylist()] == [
        14,
        12,
        10,
        15,
        13,
        11,
    ]
