"""Tests for the string kernel and the toxicity model. All insults and sentences are synthetic."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm.queries import toxicity_scores
from pagetide.llm.string_kernel import Nystroem, SubsequenceKernel
from pagetide.llm.terms import extract_terms
from pagetide.llm.toxicity import (
    fit_toxicity_model,
    score_toxicity,
    train_toxicity_model,
)
from pagetide.llm.training import TrainingSample
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import assert_columns_preserved, generate_text

INSULTS = ["numbskull", "blockhead", "dimwit", "scoundrel"]
WORDS = np.array(
    ["banana", "bandana", "cabana", "aaaaaa", "dimwit", "dixmwit", "ab", "straße"]
)


def reference_kernel(word_a: str, word_b: str) -> float:
    """Compute the normalized kernel by enumerating subsequences, without hashing."""

    def vectorize(word: str) -> Counter:
        weights = Counter()
        for indices in (
            *combinations(range(len(word)), 3),
            *combinations(range(len(word)), 4),
        ):
            if (gap := indices[-1] - indices[0] + 1 - len(indices)) <= 3:
                weights["".join(word[i] for i in indices)] += 0.7**gap
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * vectorize(right)[subseq]
            for subseq, weight in vectorize(left).items()
        )

    return dot(word_a, word_b) / (
        (dot(word_a, word_a) * dot(word_b, word_b)) ** 0.5 or 1
    )


def make_sentence(seed: int, insult: str = "") -> str:
    words = generate_text(seed, 10).replace(".", "").split()
    words.insert(Random(seed).randrange(10), insult)
    return " ".join(words)


def score_texts(model, *texts: str) -> dict:
    return model.score(pa.array(texts, pa.large_string()))


@pytest.fixture(scope="module")
def model():
    texts = [make_sentence(i, INSULTS[i % 4]) for i in range(80)] + [
        make_sentence(i) for i in range(80, 400)
    ]
    return fit_toxicity_model(
        TrainingSample(texts, np.repeat([1, 0], [80, 320]), np.ones(400)), 64
    )


def test_nystroem_matches_reference_kernel_on_landmarks():
    nystroem = Nystroem(SubsequenceKernel(), WORDS[:5])
    expected = [
        [reference_kernel(word, landmark) for landmark in WORDS[:5]] for word in WORDS
    ]
    assert np.allclose(nystroem.similarities(WORDS), expected, atol=1e-5)
    assert np.allclose(
        nystroem.features(WORDS) @ nystroem.features(WORDS[:5]).T, expected, atol=1e-4
    )


@pytest.mark.parametrize("floor", [-9.0, -0.1, 0.0, 0.3])
def test_precomputed_weight_table_reproduces_svm_margins(floor):
    kernel = SubsequenceKernel()
    weights = np.array([1.0, -2.0, 0.5, 1.5, -0.7])
    nystroem = Nystroem(kernel, WORDS[:5])
    expected = np.maximum(nystroem.features(WORDS) @ weights, floor)
    assert np.allclose(
        kernel.project(WORDS, nystroem.fold(weights), floor), expected, atol=1e-4
    )


def test_extract_terms_deobfuscates_and_respects_document_boundaries():
    texts = ["It's a D.i.m-wit! a b", "c d i m", "", "12 ?", "abcdefghijklmnopqrstu"]
    terms = extract_terms(pa.array(texts, pa.large_string()))
    assert list(zip(terms.rows, terms.words[terms.ids])) == [
        *((0, word) for word in ("^its$", "^a$", "^dimwit$", "^a$", "^b$")),
        (1, "^cdim$"),
        (4, "^abcdefghijklmnopq"),
        (4, "fghijklmnopqrstu$"),
    ]


def test_classifies_unseen_sentences(model):
    toxic = score_texts(
        model, *(make_sentence(1000 + i, INSULTS[i % 4]) for i in range(40))
    )
    assert min(toxic["score"]) > 0.9 and set(toxic["worst_word"].to_pylist()) == set(
        INSULTS
    )
    clean = score_texts(model, *(make_sentence(2000 + i) for i in range(200)))
    assert max(clean["score"]) < 0.3 and set(clean["worst_word"].to_pylist()) == {None}


@pytest.mark.parametrize(
    "disguise",
    [
        "numbxskull",
        "bloockhead",
        "scoundrl",
        "dimwits",
        "d.i.m.w.i.t",
        "D I M W I T",
        "bl0ckhead",
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    assert score_texts(model, make_sentence(3000, disguise))["score"][0] >= 0.3


def test_detects_insult_at_end_of_long_text(model):
    clean, toxic = score_texts(
        model, generate_text(1, 20_000), generate_text(1, 20_000) + " dimwit"
    )["score"]
    assert clean < 0.3 and toxic > 0.9


def test_held_out_predictions_are_accurate(spark, sample_dir, sample_docs):
    rows = collect_dicts(toxicity_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_docs)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out = (row for row in rows if row["held_out"])
    confusion = Counter(
        (sample_docs[row["doc_id"]]["toxic"], row["predicted"]) for row in held_out
    )
    assert confusion[1, 1] > 0.85 * (
        confusion[1, 1] + confusion[1, 0] + confusion[0, 1]
    )


def test_scores_all_edge_case_rows(model, odd_docs, no_docs):
    result = score_toxicity(odd_docs, model)
    assert_columns_preserved(result, "score")
    scores = dict(collect_tuples(result, "text", "score"))
    assert (
        0 <= scores[None] == scores[""] == min(scores.values())
        and max(scores.values()) < 0.3
    )
    assert score_toxicity(no_docs, model).isEmpty()
    assert score_texts(model, "", "?")["worst_word"].to_pylist() == [None, None]


@pytest.mark.parametrize(
    ("label", "low", "high"), [("NULL", 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_trains_with_single_class_or_no_labels(odd_docs, label, low, high):
    model = train_toxicity_model(
        odd_docs, odd_docs.selectExpr("doc_id", f"int({label}) AS label")
    )
    scores = collect_tuples(score_toxicity(odd_docs, model), "score")
    assert all(low <= score <= high for (score,) in scores)
