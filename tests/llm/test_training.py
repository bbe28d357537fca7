"""Tests for bounded training samples and the linear models fitted to them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pagetide.llm.linear import fit_logistic, fit_svm, sigmoid
from pagetide.llm.training import sample_labelled, sample_texts
from tests.building import make_df
from tests.llm.corpus import make_documents


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(string(id) || ' ', 40) AS text"
    )
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS label")
    sample_a, sample_b = (
        sample_labelled(docs.repartition(n), labels, 100, 30) for n in (1, 5)
    )
    assert sample_a.texts == sample_b.texts and {
        len(text) for text in sample_a.texts
    } == {30}
    assert Counter(sample_a.labels) == {0: 50, 1: 50}
    assert np.average(sample_a.labels, weights=sample_a.weights) == pytest.approx(0.1)
    assert len(set(sample_texts(docs, 70))) == 70


def test_excludes_null_conflicting_and_unmatched_labels(spark):
    docs = make_documents(spark, ["a", "b", "c", None, "e"])
    rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 1),
        (4, 0),
        (4, None),
        (9, 1),
        (None, 1),
    ]
    sample = sample_labelled(
        docs.union(docs), make_df(spark, "doc_id long, label int", rows), 50, 9
    )
    assert sorted(zip(sample.texts, sample.labels)) == [("a", 1), ("e", 0)]


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    weights, bias = fit_logistic(features, labels, np.ones(20_000), 0.1)
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_svm_margin_depends_only_on_support_vectors():
    features = np.array([[-50.0], [1], [3], [9]])
    svm = fit_svm(features, np.array([0, 0, 1, 1]), np.ones(4), 1e-4)
    assert svm.margins(features[1:3]) == pytest.approx([-1, 1], abs=0.01)
