"""Tests for point lookups, range reports and archive compaction."""

from __future__ import annotations

from collections import Counter

import pytest

from pagetide import schemas
from pagetide.operators.joins import fits_broadcast
from pagetide.serving import lookups, ranges, reads, views
from pagetide.serving.tables import PAGES, compact_archive
from pagetide.workspace import materialize
from tests.building import archive, utc_time, make_event, make_df, settings
from tests.comparing import get_physical_plan, collect_tuples
from tests.watching import watched

AS_OF = utc_time("31 02:30")


@pytest.fixture
def pages(spark):
    rows = [
        (7, "u1", "T1", "a", 0),
        (7, None, "T2", "b", 1),
        (8, "u3", "T3", "a", None),
    ]
    return make_df(spark, schemas.PAGES, rows)


@pytest.fixture
def users(spark):
    rows = [
        (1, "Ada", 5, utc_time("30 23:59")),
        (1, "Ada", None, utc_time("31 00:00")),
        (1, "Ada", 9, utc_time("31 01:00")),
        (1, "Ada", 9, utc_time("31 02:30")),
        (2, None, 7, utc_time("31 01:00")),
        (2, "Bo", 8, utc_time("31 02:00")),
        (3, "Cy", 6, utc_time("31 02:31")),
    ]
    return make_df(spark, schemas.USERS, rows)


def test_page_lookup_breaks_ties_by_max_domain(pages):
    assert collect_tuples(reads.page_by_id(pages, "007")) == [(7, None, "T2", 1)]
    assert collect_tuples(reads.page_by_id(pages, 9)) == []


def test_page_lookup_pushes_id_filter_down_to_scan(spark, pages, location):
    PAGES.seed(pages, location)
    assert "EqualTo(id,7)" in get_physical_plan(
        reads.page_by_id(PAGES.read(spark, location), 7)
    )


def test_pages_by_user_sorts_newest_first_and_keeps_nulls_and_duplicates(users):
    assert collect_tuples(reads.pages_by_user(users, "1")) == [([9, 9, None, 5],)]
    assert collect_tuples(reads.pages_by_user(users, 4)) == []


@pytest.mark.parametrize(
    "argument", ["", "abc", "²", "-1", -1, " 7", "7\n", "9" * 20, None, True]
)
def test_invalid_id_is_rejected(pages, users, argument):
    with pytest.raises(ValueError, match="not a valid id"):
        reads.page_by_id(pages, argument)
    with pytest.raises(ValueError, match="not a valid id"):
        reads.pages_by_user(users, argument)


def test_domains_are_listed_and_counted_by_exact_name(pages):
    assert collect_tuples(views.list_domains(pages)) == [("a",), ("b",)]
    assert collect_tuples(reads.count_pages_for_domain(pages, "a")) == [("a", 2)]
    assert collect_tuples(reads.count_pages_for_domain(pages, "A")) == []
    with pytest.raises(ValueError, match="empty"):
        reads.count_pages_for_domain(pages, "")


def test_range_defaults_to_day_to_date_with_inclusive_bounds(users):
    by_user = reads.users_in_range(users, None, "", AS_OF).collect()
    assert by_user == [(1, "Ada", 3), (2, "Bo", 1), (2, None, 1)]
    by_page = reads.users_in_range_by_page(
        users, "2024-01-31T01:00:00Z", None, AS_OF
    ).collect()
    assert by_page == [(1, "Ada", 9, 2), (2, "Bo", 8, 1), (2, None, 7, 1)]


@pytest.mark.parametrize("invalid", ["yesterday", "2024-01-31", "2024-02-30T00:00:00Z"])
def test_range_is_rejected_if_either_bound_is_invalid(users, invalid):
    for bounds in ((invalid, None), ("2024-01-31T01:00:00Z", invalid)):
        with pytest.raises(ValueError):
            reads.users_in_range(users, *bounds, AS_OF)


def test_invalid_requests_include_malformed_dates_but_not_reversed_ranges(spark):
    request_args = [
        ("users", "today", None),
        ("users", "2024-01-31T02:00:00Z", "2024-01-31T01:00:00Z"),
        ("bot_stats", "today", None),
    ]
    requests = make_df(
        spark,
        schemas.REPORT_REQUESTS,
        [(i, AS_OF, *args) for i, args in enumerate(request_args)],
    )
    assert collect_tuples(ranges.filter_invalid_requests(requests)) == [
        (0, AS_OF, *request_args[0])
    ]


def test_stored_statistics_are_found_across_midnight(spark):
    def make_stats_df(schema, entries):
        return make_df(
            spark, schema, [(str(hour), "?", entries) for hour in (19, 20, 23, 1, 2)]
        )

    assert collect_tuples(
        reads.read_domains_stats(make_stats_df(schemas.STATS_DOMAINS, []), AS_OF)
    ) == [("20", "?", [])]
    top_users = make_stats_df(schemas.STATS_USERS, None)
    assert collect_tuples(reads.read_users_stats(top_users, AS_OF)) == [
        ("20", "?", None)
    ]
    assert collect_tuples(reads.read_users_stats(top_users, utc_time("31 03:00"))) == []
    hourly_stats = make_stats_df(schemas.STATS_CREATED_PAGES, [("a", 2), (None, 0)])
    assert reads.read_created_pages_stats(hourly_stats, AS_OF).collect() == [
        (hour, "?", [{"a": 2}, {"null": 0}]) for hour in ("1", "23", "20")
    ]


def test_recompacting_archive_overwrites_table(spark, location):
    compact_archive(archive(spark, make_event(page_id="5")), location)
    table = compact_archive(
        archive(spark, make_event(title="Old"), make_event(title=None)), location
    )
    assert collect_tuples(table.read(), "id", "title", "record_id", "versions") == [
        (1, None, 1, 2)
    ]


def test_user_lookups_spread_large_page_list_copies_across_tasks(
    spark, as_if_large, many_tasks
):
    page_exprs = ("xxhash64(id) AS page_id", "timestamp_seconds(60 * id) AS ingest_ts")
    users = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", *page_exprs
    )
    # User 0 has too few requests to qualify as a hot key by request count alone.
    request_exprs = (
        "'user' AS endpoint",
        "string(IF(id % 50 = 0, 0, 3 * id + 1)) AS argument",
    )
    requests = spark.range(0, 2000, 1, 8).selectExpr("id AS request_id", *request_exprs)
    with watched(spark) as metrics:
        responses = lookups.answer_user_lookups(requests, users)
        sizes = collect_tuples(responses, "spark_partition_id()", "size(pages_ids)")
    assert Counter(size for _, size in sizes) == {10_000: 40, 1: 1960}
    assert (
        max(Counter(partition_id for partition_id, size in sizes if size > 1).values())
        <= 20
    )
    for tasks in metrics.stages.values():
        write_sizes = [size for _, size in tasks]
        assert sum(write_sizes) < 100_000 or max(write_sizes) < sum(write_sizes) / 2


def test_domain_lookups_use_one_broadcast_join_regardless_of_page_count(spark):
    pages = materialize(
        spark.range(50_000).selectExpr("id", "string(hash(id) % 9) AS domain")
    )
    request_exprs = ("'domain' AS endpoint", "string(id % 20) AS argument")
    requests = spark.range(5000).selectExpr("id AS request_id", *request_exprs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert not fits_broadcast(pages)
        plan = get_physical_plan(lookups.answer_domain_lookups(requests, pages))
    assert plan.count(") BroadcastHashJoin") == 1 and "hashpartitioning" not in plan
