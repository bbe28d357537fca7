"""Tests for best-fit packing: agreement with a linear-scan reference and lossless round trips."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from pagetide.llm import recipe
from pagetide.llm.packing import (
    attention_costs,
    find_best_packing,
    fill_sequences,
    pack_documents,
)
from pagetide.llm.queries import packed_sequences
from pagetide.llm.texts import word_count
from pagetide.llm.tokens import token_ids
from tests.building import make_df
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

COSTS = {8: 9.0, 16: 17.0, 32: 35.0}


def reference_cost(items: list[int], min_bin_size: int) -> float:
    """Compute the best-fit packing cost by scanning every bin for each item."""
    bins = []
    for item in items:
        candidates = [bin_ for bin_ in bins if bin_["room"] >= item]
        if not candidates:
            candidates = [
                {
                    "room": min(s for s in COSTS if s >= max(item, min_bin_size)),
                    "content": 0,
                }
            ]
            bins += candidates
        best_bin = min(candidates, key=lambda bin_: bin_["room"])
        best_bin["room"] -= item
        best_bin["content"] += item
        # Break ties on remaining capacity by preferring the most recently used bin.
        bins.sort(key=lambda bin_: bin_ is not best_bin)
    return sum(
        min(cost for size, cost in COSTS.items() if size >= bin_["content"])
        for bin_ in bins
    )


def assert_valid_packing(
    placements: list[dict], doc_lengths: list[tuple], sizes
) -> None:
    """Assert that each token is placed once and each sequence is contiguous and minimally sized."""
    tokens_by_doc = defaultdict(int)
    tokens_by_sequence = defaultdict(int)
    for chunk in sorted(placements, key=lambda chunk: chunk["start"]):
        tokens_by_doc[chunk["doc_id"]] += chunk["length"]
        assert chunk["start"] % max(sizes) == 0
    non_empty = [chunk for chunk in placements if chunk["length"]]
    for chunk in sorted(non_empty, key=lambda chunk: chunk["position"]):
        assert chunk["position"] == tokens_by_sequence[chunk["sequence_id"]]
        tokens_by_sequence[chunk["sequence_id"]] += chunk["length"]
    for chunk in non_empty:
        num_tokens = tokens_by_sequence[chunk["sequence_id"]]
        assert chunk["sequence_length"] == min(
            size for size in sizes if size >= num_tokens
        )
    for doc_id, length in doc_lengths:
        tokens_by_doc[doc_id] -= length
    assert not any(tokens_by_doc.values())
    assert len(placements) == sum(
        max(1, -(-length // max(sizes))) for _, length in doc_lengths
    )


@pytest.mark.parametrize("seed", range(20))
def test_cost_matches_reference_best_fit(seed):
    rng = Random(seed)
    items = sorted(
        (rng.randint(1, rng.choice([6, 20, 32])) for _ in range(60)), reverse=True
    )
    cost = sum(COSTS[size] for size in find_best_packing(items, COSTS).sizes)
    assert cost == min(reference_cost(items, min_bin_size) for min_bin_size in COSTS)


def test_opens_larger_bins_when_cheaper_and_downsizes_after_packing():
    assert find_best_packing([5, 5, 5, 5], COSTS) == (
        [0, 0, 0, 1],
        [0, 5, 10, 0],
        [16, 8],
    )
    assert find_best_packing([8, 8], {8: 1, 16: 3}).sizes == [8, 8]


def test_packs_all_edge_case_rows(odd_docs):
    costs = attention_costs([64, 256])
    placements = collect_dicts(pack_documents(odd_docs, word_count(), costs))
    assert_valid_packing(
        placements,
        [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()],
        costs,
    )
    assert {chunk["sequence_id"] for chunk in placements if not chunk["length"]} == {
        None
    }


def test_heavily_duplicated_row_is_distributed_across_groups(spark):
    rows = [(7, 5)] * 3000 + [(8, None), (9, -3)]
    docs = make_df(spark, "doc_id int, n int", rows)
    placements = collect_dicts(pack_documents(docs, "n", COSTS, group_pieces=200))
    assert_valid_packing(placements, [(7, 5)] * 3000 + [(8, 0), (9, 0)], COSTS)
    copies = [chunk for chunk in placements if chunk["doc_id"] == 7]
    assert sorted(chunk["copy"] for chunk in copies) == list(range(3000))
    assert max(Counter(chunk["sequence_id"] >> 32 for chunk in copies).values()) < 600


def test_packing_plan_is_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr("id % 400 AS doc_id", "pmod(hash(id), 40) AS n")
    plans = (
        pack_documents(docs.repartition(n), "n", COSTS, group_pieces=100)
        for n in (1, 7)
    )
    assert collect_tuples(next(plans)) == collect_tuples(next(plans))


def test_documents_round_trip_through_packed_sequences(spark):
    docs = make_documents(spark, [None, *(generate_text(i, i) for i in range(30))])
    tokens = docs.select(
        "doc_id", token_ids(spark, recipe.load_default_encoder()).alias("ids")
    )
    placements = pack_documents(
        tokens.selectExpr("doc_id", "size(ids) AS n"), "n", COSTS
    )
    sequences = dict(collect_tuples(fill_sequences(placements, tokens)))
    rebuilt = defaultdict(list)
    for doc_id, _, _, length, sequence_id, position, size in collect_tuples(placements):
        rebuilt[doc_id] += sequences[sequence_id][position : position + length]
        assert len(sequences[sequence_id]) == size
    assert rebuilt == dict(collect_tuples(tokens))


def test_sample_corpus_padding_is_below_one_percent(spark, sample_dir, sample_docs):
    placements = collect_dicts(packed_sequences(spark, sample_dir))
    assert {chunk["doc_id"] for chunk in placements} == set(sample_docs)
    capacities = {
        chunk["sequence_id"]: chunk["sequence_length"] for chunk in placements
    }
    assert set(capacities.values()) == set(recipe.SEQUENCE_LENGTHS)
    assert sum(chunk["length"] for chunk in placements) > 0.99 * sum(
        capacities.values()
    )


def test_accepts_empty_input_and_requires_sequence_lengths(no_docs):
    assert pack_documents(no_docs, word_count(), COSTS).isEmpty()
    with pytest.raises(ValueError, match="sequence length"):
        pack_documents(no_docs, word_count(), {})
