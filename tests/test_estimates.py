"""Compare approximate aggregates with exact results on sample, edge-case and skewed data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from math import ceil, floor

import pytest

from pagetide.analytics.estimates import (
    estimate_distinct_creators,
    find_heavy_hitters,
    estimate_page_size_quantiles,
    update_creator_sketches,
)
from pagetide.plans import analytics
from pagetide.plans.definitions import load_sql_definition
from pagetide.sources.inputs import input_path
from tests.building import archive, make_event
from tests.comparing import run_sql, collect_tuples


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write events with too many users for exact sketches; one user has a third of the pages."""
    output_dir = str(tmp_path_factory.mktemp("crowd"))
    spark.range(240_000, numPartitions=4).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS user"
    ).selectExpr(
        "struct('' AS id, timestamp_seconds(1704900000 + id div 2) AS dt, 'a' AS domain) AS meta",
        "struct(user AS user_id, string(user) AS user_text, id % 7 = 0 AS user_is_bot) performer",
        "pmod(xxhash64(id), 1000000) AS rev_len",
    ).write.parquet(
        input_path(output_dir, "page_events")
    )
    return output_dir


@pytest.fixture(params=["large_sample_dir", "odd_dir", "crowd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_ground_truth(query_name: str, data_dir: str) -> list[tuple]:
    rows = run_sql(load_sql_definition(f"ground_truth/{query_name}"), data_dir)
    return [tuple(row.values()) for row in rows]


def assert_counts_are_close(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that counts are within 5% or 2 of the exact values, keyed by the first two columns."""
    estimates_by_key = {row[:2]: row[2:] for row in estimated}
    assert len(estimated) == len(exact)
    for row in exact:
        for estimate, count in zip(estimates_by_key[row[:2]], row[2:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count), row


def test_creators_per_domain_and_day(spark, data_dir):
    estimated = analytics.approx_creators_per_domain(spark, data_dir)
    assert_counts_are_close(
        collect_tuples(estimated), query_ground_truth("creators_per_domain", data_dir)
    )


def test_creators_per_window(spark, data_dir):
    estimated = analytics.approx_window_creators(spark, data_dir)
    assert_counts_are_close(
        collect_tuples(estimated), query_ground_truth("creators_per_window", data_dir)
    )


def test_heavy_hitters(spark, data_dir):
    exact_counts = dict(query_ground_truth("pages_per_user", data_dir))
    heavy_hitters = dict(
        collect_tuples(analytics.approx_heavy_creators(spark, data_dir))
    )
    assert len(heavy_hitters) == 20 and heavy_hitters.items() <= exact_counts.items()
    max_omitted = max(
        pages for user, pages in exact_counts.items() if user not in heavy_hitters
    )
    assert max_omitted - min(heavy_hitters.values()) <= 2 * (
        sum(exact_counts.values()) // 2000
    )


def test_page_size_quantiles(spark, data_dir):
    sizes_by_group = {
        row[:2]: row[2] for row in query_ground_truth("page_sizes", data_dir)
    }
    estimated = collect_tuples(analytics.approx_page_size_quantiles(spark, data_dir))
    assert len(estimated) == len(sizes_by_group)
    for domain, by_bot, page_count, *quantiles in estimated:
        sizes = sizes_by_group[domain, by_bot]
        assert page_count == len(sizes) and quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= min(max_rank, ceil((probability + 0.005) * page_count))
            assert max_rank >= floor((probability - 0.005) * page_count)


def test_quantiles_return_input_values_without_precision_loss(spark):
    sizes = [-1, 2**53 + 1, 2**63 - 2]
    events = archive(spark, *(make_event(rev_len=size) for size in sizes))
    assert collect_tuples(estimate_page_size_quantiles(events)) == [
        ("a.example", False, 3, *sizes[1:], sizes[2])
    ]


def test_heavy_hitters_include_all_creators_at_low_cardinality(spark, many_tasks):
    events = archive(spark, *(make_event(user=user) for user in (4, 4, 9, None)))
    assert find_heavy_hitters(events).collect() == [(4, 2), (9, 1)]


def test_sketches_merge_overlapping_batches(spark, location):
    for names in (["", "Ada"], ["Ada", "Bo"]):
        table = update_creator_sketches(
            archive(spark, *(make_event(name=name) for name in names)), location
        )
    assert (
        collect_tuples(estimate_distinct_creators(table.read()), "creators")
        == [(3,)] * 4
    )
