"""Tests for the compression classifier on held-out texts. All junk text is synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pagetide.llm.compression_classifier import (
    fit_quality_model,
    score_quality,
    train_quality_model,
)
from pagetide.llm.queries import quality_scores
from pagetide.llm.training import TrainingSample
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import assert_columns_preserved, generate_text

LICENCE = (
    "\nAll rights reserved; copying of this made-up page is forbidden by its owners."
)


def generate_junk_text(seed: int, num_words: int = 120) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!!! ")


@pytest.fixture(scope="module")
def model():
    texts = [generate_text(i) + LICENCE * (i == 1) for i in range(80)]
    texts += [generate_junk_text(i) + LICENCE for i in range(80)]
    return fit_quality_model(TrainingSample(texts, np.repeat([1, 0], 80), np.ones(160)))


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir, sample_docs):
    rows = collect_dicts(quality_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_docs)
    for row in rows:
        assert row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    pairs = [
        (r["score"], sample_docs[r["doc_id"]]["quality"]) for r in rows if r["held_out"]
    ]
    scores, labels = np.array([pair for pair in pairs if pair[1] is not None]).T
    assert (
        np.mean((scores >= 0.3) == labels) > 0.95
        and np.mean((scores - labels) ** 2) < 0.03
    )


def test_score_uses_full_text_and_ignores_boilerplate_lines(model):
    texts = [
        generate_text(900, 300) + generate_junk_text(901, 9000),
        generate_junk_text(902, 300) + generate_text(903, 9000),
    ]
    scores = model.score(
        pa.array([*texts, generate_text(904, 15) + LICENCE], pa.large_string())
    )
    assert scores[0] < 0.1 and min(scores[1:]) > 0.5


def test_scores_all_edge_case_rows(model, odd_docs, no_docs):
    scored = score_quality(odd_docs, model)
    assert_columns_preserved(scored, "score")
    scores = dict(collect_tuples(scored, "text", "score"))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert score_quality(no_docs, model).isEmpty()


@pytest.mark.parametrize(
    ("label", "low", "high"), [("NULL", 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_trains_with_single_class_or_no_labels(odd_docs, label, low, high):
    model = train_quality_model(
        odd_docs, odd_docs.selectExpr("doc_id", f"int({label}) AS label")
    )
    assert all(
        low <= score <= high
        for (score,) in collect_tuples(score_quality(odd_docs, model), "score")
    )
