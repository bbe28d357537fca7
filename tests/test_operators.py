"""Compare the generic operators with brute-force implementations on skewed data."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import desc

from pagetide.operators.components import connected_components
from pagetide.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    prune_to_batch_keys,
)
from pagetide.operators.merges import latest_by_key
from pagetide.operators.percentiles import exact_percentiles
from pagetide.operators.ranking import (
    add_row_numbers_by_id,
    add_row_numbers,
    top_k_per_group,
)
from pagetide.operators.timelines import totals_as_of
from tests.building import utc_time, make_df, settings
from tests.comparing import get_physical_plan, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows where half have the hot key 0 and some have a null key."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 500, 1)) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = make_df(
        spark, "key bigint, text string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    salted = skew_aware_join(skewed, lookup_df, ["key"], ["id"], how)
    assert "Broadcast" not in get_physical_plan(salted)
    assert collect_tuples(salted) == collect_tuples(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, as_if_large, many_tasks
):
    joined = skew_aware_join(skewed, spark.range(500).toDF("key"), ["key"], ["id"])
    rows_per_partition = Counter(collect_tuples(joined, "spark_partition_id()"))
    assert max(rows_per_partition.values()) < 3000 / 4


def test_salted_join_matches_hot_key_with_narrower_lookup_key_type(
    spark, skewed, as_if_large
):
    lookup_df = make_df(spark, "key int, text string", [(0, "a")])
    assert skew_aware_join(skewed, lookup_df, ["key"], ["id"], "inner").count() == 1500


def test_broadcast_respects_size_threshold(spark, skewed):
    small_df = spark.range(3, 6).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert fits_broadcast(small_df) and not fits_broadcast(skewed)
        pruned = prune_to_batch_keys(skewed, small_df, ["key"])
        assert "Exchange hashpartitioning" not in get_physical_plan(pruned)
        assert set(collect_tuples(pruned, "key")) == {(3,), (5,)}
        assert prune_to_batch_keys(skewed, skewed, ["key"]) is skewed
        joined = skew_aware_join(small_df, skewed, ["key"], ["key"])
        assert collect_tuples(joined) == collect_tuples(
            small_df.join(skewed, "key", "left")
        )


def test_latest_by_key_returns_latest_row_or_latest_non_null_values(spark):
    updates = [
        (1, 1, "old", 10),
        (1, 3, None, 30),
        (1, 2, "new", None),
        (2, 1, None, None),
    ]
    df = make_df(spark, "key int, place int, name string, page int", updates)
    assert collect_tuples(latest_by_key(df, ["key"], ["place"])) == [
        (1, None, 30),
        (2, None, None),
    ]
    assert collect_tuples(latest_by_key(df, ["key"], ["place"], skip_nulls=True)) == [
        (1, "new", 30),
        (2, None, None),
    ]


def test_row_numbers_are_consecutive_when_groups_span_partitions(skewed, many_tasks):
    df = skewed.filter("key IS NOT NULL")
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert collect_tuples(add_row_numbers(df, ["key"], [desc("id")])) == collect_tuples(
        expected
    )


def test_row_numbers_follow_id_order_across_chunks(skewed):
    df = skewed.filter("key IS NOT NULL").selectExpr("key", "3 * id - 500 AS id")
    expected = df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    assert collect_tuples(
        add_row_numbers_by_id(df, "key", "id", chunk_ids=100)
    ) == collect_tuples(expected)


def test_totals_as_of_match_brute_force_scan(spark):
    rng = Random(2)
    times = [
        utc_time(f"30 {hour}:{minute}")
        for hour in (10, 11, 15)
        for minute in (10, 19, 20, 21)
    ]
    changes = [(rng.choice("aab"), rng.choice([*times, None]), i, i) for i in range(60)]
    lookups = [(key, time) for key in "abc" for time in times]
    actual = totals_as_of(
        make_df(spark, "key string, time timestamp", lookups),
        make_df(spark, "key string, time timestamp, total bigint, top bigint", changes),
        ["key"],
        total="sum",
        top="max",
    )

    def compute_expected(key: str, time) -> tuple:
        values = [
            value for k, ts, value, _ in changes if k == key and (ts or time) <= time
        ]
        return key, time, sum(values) if values else None, max(values, default=None)

    assert collect_tuples(actual) == [compute_expected(*lookup) for lookup in lookups]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k = top_k_per_group(skewed, ["key"], [desc("id")], 2)
    assert "2, Partial" in get_physical_plan(top_k)
    assert collect_tuples(top_k.filter("key = 0"), "list_position", "id") == [
        (1, 2998),
        (2, 2996),
    ]


def test_percentiles_are_exact(spark):
    rng = Random(3)
    groups = {
        "wide": [int(rng.gauss(0, 1) * 10 ** rng.randrange(12)) for _ in range(1001)],
        "one band": [10**12 + rng.randrange(300) for _ in range(1000)],
        "one value": [7] * 500 + [-1, 9],
        "extreme": [-(2**63), 0, 2**63 - 1],
        "single": [5],
    }
    counts = Counter(
        (name, value) for name, values in groups.items() for value in values
    )
    histogram = make_df(
        spark,
        "name string, value bigint, occurrences bigint",
        [(*k, n) for k, n in counts.items()],
    )
    percentiles = {f"p{percent}": percent for percent in (1, 50, 95, 100)}
    assert collect_tuples(exact_percentiles(histogram, "name", percentiles)) == sorted(
        (
            name,
            *(
                sorted(values)[-(-p * len(values) // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    )


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1400)]
    ring = [(2000 + i, 2000 + (i + 1) % 5) for i in range(5)]
    edges = make_df(spark, "a int, b int", [*chain, *star, *ring, *ring, (3000, 3000)])
    nodes_by_component: dict[int, set[int]] = {}
    for node, component in collect_tuples(connected_components(edges)):
        nodes_by_component.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(61)),
        set(range(1000, 1400)),
        set(range(2000, 2005)),
    ]
