"""Tests for language identification: codewords, decoding and held-out accuracy."""

from __future__ import annotations

import zlib
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm.language_id import (
    codewords,
    fit_language_model,
    identify_languages,
    train_language_model,
)
from pagetide.llm.queries import language_predictions
from pagetide.llm.training import TrainingSample
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    make_documents,
    generate_text,
)


def fit_model(examples: list[tuple[str, str]]):
    texts, labels = zip(*examples)
    return fit_language_model(
        TrainingSample(list(texts), np.array(labels), np.ones(len(texts)))
    )


@pytest.fixture(scope="module")
def model():
    return fit_model(
        [(generate_text(i, 60, lang), lang) for lang in SYLLABLES for i in range(40)]
    )


def test_held_out_predictions_are_accurate(spark, sample_dir, sample_docs):
    rows = collect_dicts(language_predictions(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_docs)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    correct = [
        r["lang_pred"] == sample_docs[r["doc_id"]]["lang"]
        for r in rows
        if r["held_out"]
    ]
    assert (
        np.mean(correct) > 0.98 and np.mean([row["ambiguous"] for row in rows]) < 0.01
    )


@pytest.mark.parametrize(
    ("count", "distance"), [(2, 1), (4, 4), (7, 32), (8, 12), (100, 16)]
)
def test_codewords_meet_minimum_hamming_distance(count, distance):
    codebook = codewords(count)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= distance
    assert (abs(codebook.sum(axis=0)) < count).all()


def test_identifies_many_languages_despite_bit_errors():
    def make_text(lang: int, seed: int) -> str:
        alphabet = Random(lang).sample(
            [chr(codepoint) for codepoint in range(0x430, 0x450)], 9
        )
        return "".join(Random(seed).choices([*alphabet, " "], k=200))

    model = fit_model(
        [
            (make_text(lang, seed), f"l{lang:02}")
            for lang in range(12)
            for seed in range(15)
        ]
    )
    signs = np.where(np.arange(model.weights.shape[1]) < 4, -1, 1)
    corrupted_model = replace(model, weights=model.weights * signs)
    unseen_texts = pa.array([make_text(lang, 99) for lang in range(12)])
    assert list(corrupted_model.predict(unseen_texts, 0.1)["lang_pred"]) == list(
        model.languages
    )


def test_distance_is_weighted_sum_of_per_bit_losses(model):
    margins = np.random.default_rng(1).normal(size=(5, 3))
    expected = [
        [weights @ np.log1p(np.exp(-codeword * row)) for codeword, weights in pairs]
        for row in margins
        for pairs in [zip(model.codewords, model.reliability)]
    ]
    assert np.allclose(model.distances(margins), expected)
    assert np.allclose(model.reliability.sum(axis=1), 1)


def test_prediction_flags_mixed_languages_as_ambiguous_and_uses_full_text(model):
    mixed_texts = [
        f"{generate_text(1, 400 - n)} {generate_text(2, n, 'fr')}" for n in range(401)
    ]
    result = model.predict(pa.array(mixed_texts), 0.1)
    (flagged,) = np.nonzero(result["ambiguous"])
    assert len(flagged) and 100 < flagged.min() and flagged.max() < 300
    assert (result["lang_pred"][100], result["lang_pred"][300]) == ("en", "fr")


def test_only_texts_without_letters_are_undetermined(model, odd_docs):
    result = identify_languages(odd_docs, model)
    assert_columns_preserved(result, "lang_pred", "score")
    for text, language, score in collect_tuples(result, "text", "lang_pred", "score"):
        assert (
            (language == "und")
            == (not any(map(str.isalpha, text or "")))
            == (score == 0)
        )
        assert 0 <= score <= 1


def test_trains_with_single_language_or_empty_input(spark, odd_docs, no_docs):
    docs = make_documents(spark, ["word"])
    columns = ("lang_pred", "score", "ambiguous")
    monolingual = train_language_model(odd_docs)
    untrained = train_language_model(no_docs)
    assert collect_tuples(identify_languages(docs, monolingual), *columns) == [
        ("en", 1.0, False)
    ]
    assert collect_tuples(identify_languages(docs, untrained), *columns) == [
        ("und", 0.0, False)
    ]
    assert identify_languages(no_docs, untrained).isEmpty()
