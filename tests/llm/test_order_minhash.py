"""Tests for Order MinHash against a reference estimate using true random permutations."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm.order_minhash import OrderMinHash
from tests.building import make_df
from tests.comparing import collect_tuples
from tests.llm.corpus import make_edge_case_rows, generate_text

HALVES = generate_text(1, 25), generate_text(2, 25)


def estimate_similarity(
    text_a: str, text_b: str, sketch=OrderMinHash(entries=4000)
) -> float:
    sig_a, sig_b = (
        np.frombuffer(sig, np.uint32) for sig in sketch.sign(pa.array([text_a, text_b]))
    )
    return (sig_a == sig_b).mean()


def reference_similarity(
    text_a: str, text_b: str, k: int, selected: int, trials: int = 4000
) -> float:
    def enumerate_kmers(text: str) -> list[tuple[str, int]]:
        counts, items = Counter(), []
        for start in range(len(text) - k + 1):
            counts[kmer := text[start : start + k]] += 1
            items.append((kmer, counts[kmer]))
        return items

    def select_kmers(items: list, rank: dict) -> list[str]:
        lowest_ranked = sorted(items, key=rank.get)[:selected]
        return [item[0] for item in items if item in lowest_ranked]

    rng = Random(0)
    kmers_a = enumerate_kmers(text_a)
    kmers_b = enumerate_kmers(text_b)
    ranks = ({item: rng.random() for item in kmers_a + kmers_b} for _ in range(trials))
    return (
        sum(
            select_kmers(kmers_a, rank) == select_kmers(kmers_b, rank) for rank in ranks
        )
        / trials
    )


@pytest.mark.parametrize(
    ("first", "second", "k", "selected"),
    [
        (HALVES[0] + HALVES[1], HALVES[0] + generate_text(3, 10), 8, 2),
        (HALVES[0] + HALVES[1], HALVES[1] + HALVES[0], 8, 2),
        ("ab" * 40 + "c" * 20, "ab" * 10 + "c" * 70, 3, 3),
    ],
)
def test_similarity_matches_true_permutations(first, second, k, selected):
    actual = estimate_similarity(first, second, OrderMinHash(k, selected, entries=4000))
    assert actual == pytest.approx(
        reference_similarity(first, second, k, selected), abs=0.04
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition():
    text = "".join(HALVES)
    swapped = "".join(reversed(HALVES))
    assert (
        estimate_similarity(text, swapped, OrderMinHash(selected=1, entries=4000)) > 0.9
    )
    assert estimate_similarity(text, swapped) < 0.6
    assert estimate_similarity(text * 2, text * 8) < 0.2


def test_similarity_decreases_with_more_edits_at_end_of_text():
    text = generate_text(4, 500)
    offsets = (len(text) - num_edits for num_edits in (0, 40, 400, 1600))
    edited = (text[:offset] + text[offset:].upper() for offset in offsets)
    similarities = [
        estimate_similarity(text, other) for other in (*edited, generate_text(5, 500))
    ]
    assert similarities[0] == 1 and similarities[-1] < 0.01
    assert all(prev > curr for prev, curr in zip(similarities, similarities[1:]))


def test_edge_case_signatures_match_only_for_identical_texts(odd_docs, no_docs):
    sketch = OrderMinHash()
    pairs = set(
        collect_tuples(
            odd_docs.withColumn("s", sketch.signature()), "nvl(text, '')", "s"
        )
    )
    assert (
        len(pairs)
        == len({sig for _, sig in pairs})
        == len({row[1] or "" for row in make_edge_case_rows()})
    )
    assert no_docs.select(sketch.signature()).isEmpty()


def test_spark_compares_signatures_elementwise(spark):
    sketch = OrderMinHash()
    texts = ["".join(HALVES), HALVES[0]]
    sig_a, sig_b = sketch.sign(pa.array(texts))
    pairs = make_df(
        spark, "a binary, b binary", [(sig_a, None), (sig_a, sig_b), (sig_a, sig_a)]
    )
    assert collect_tuples(pairs.select(sketch.likeness("a", "b"))) == [
        (None,),
        (estimate_similarity(*texts, sketch),),
        (1.0,),
    ]
