"""Tests for source mixing against reference water-filling and Pareto sampling implementations."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from pagetide.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from pagetide.llm.queries import source_mix
from pagetide.llm.texts import word_count
from tests.building import make_df
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import assert_columns_preserved, make_edge_case_rows, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, budget: float = 1.5, max_copies: int = 2) -> dict:
    """Allocate the budget by cyclic weights 3, 1, 2, redistributing any excess over a source's cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        level = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if level * weights[source] > max_copies * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                level * weights.pop(source), max_copies * sizes[source]
            )
    return targets


def test_sample_corpus_mix_is_within_tolerance_of_targets(
    spark, sample_dir, sample_docs
):
    sizes, sampled_sizes = Counter(), Counter()
    for doc in sample_docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    targets = reference_targets(sizes)
    rows = collect_dicts(source_mix(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_docs)
    for row in rows:
        source = row["source"]
        full_copies = int(row["target"] / row["source_size"])
        assert row["size"] == len(split_words(sample_docs[row["doc_id"]]["text"]))
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (
            full_copies * row["size"],
            min(full_copies + 1, 2) * row["size"],
        )
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(targets, rel=0.05)


def test_samples_rows_with_lowest_pareto_rank(spark, as_if_large, many_tasks):
    sizes = [1 + i % 50 if i else 40_000 for i in range(600)]
    docs = make_df(spark, "doc_id long, n long", enumerate(sizes)).selectExpr(
        "*", "'s' AS source"
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0)])
    mixed = mix_sources(docs, "n", weights, budget=1.8, size_power=1, draws=1, seed=5)

    scale = (0.8 * sum(sizes) - sizes[0]) / sum(size**2 for size in sizes[1:])
    inclusion_probs = {i: scale * size for i, size in enumerate(sizes) if i}
    hashes = dict(collect_tuples(docs, "doc_id", "xxhash64(5, 1, doc_id, n)"))

    def pareto_rank(i: int) -> float:
        uniform = hashes[i] % 2**64 / 2**64
        return uniform / (1 - uniform) / (inclusion_probs[i] / (1 - inclusion_probs[i]))

    sampled_ids = {
        0,
        *sorted(inclusion_probs, key=pareto_rank)[
            : round(sum(inclusion_probs.values()))
        ],
    }
    assert collect_tuples(mixed, "doc_id", "copies") == [
        (i, 1 + (i in sampled_ids)) for i in range(600)
    ]


def test_weights_select_sources_regardless_of_partitioning(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "10 AS n"
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("0", 1.0), ("1", 0.0), ("absent", 5.0)])
    mixed_a, mixed_b = (
        mix_sources(docs.repartition(n), "n", weights, budget=0.5) for n in (1, 7)
    )
    assert collect_tuples(mixed_a) == collect_tuples(mixed_b)
    assert Counter(collect_tuples(repeat_rows(mixed_a), "source")) == {("0",): 450}


def test_excess_budget_is_capped_at_max_copies(spark):
    docs = make_df(
        spark,
        "doc_id int, source string, n int",
        [(1, "a", 5), (2, "b", 7), (3, "c", 0)],
    )
    mixed = mix_sources(
        docs, "n", assign_cyclic_weights(docs, [3, 1]), budget=9, max_copies=2
    )
    assert collect_tuples(mixed, "doc_id", "target", "copies") == [
        (1, 10, 2),
        (2, 14, 2),
        (3, 0, 0),
    ]


def test_edge_case_rows_preserve_columns_and_null_source_sorts_last(odd_docs):
    mixed = mix_sources(
        odd_docs, word_count(), assign_cyclic_weights(odd_docs, [3, 1, 2]), 1.5, 2
    )
    assert_columns_preserved(mixed, "size", "copies")
    sizes = defaultdict(int)
    for _, text, _, source in make_edge_case_rows():
        sizes[source] += len(split_words(text))
    rows = collect_tuples(mixed, "source", "target", "copies")
    assert len(rows) == len(make_edge_case_rows()) and {row[2] for row in rows} <= {
        0,
        1,
        2,
    }
    assert dict(row[:2] for row in rows) == pytest.approx(reference_targets(sizes))


def test_empty_input_returns_empty_mix(no_docs):
    assert mix_sources(
        no_docs, word_count(), assign_cyclic_weights(no_docs, [1])
    ).isEmpty()
