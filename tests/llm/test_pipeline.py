"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from pagetide.llm import queries, recipe
from pagetide.sources.inputs import input_path
from pagetide.workspace import materialize
from tests.comparing import collect_tuples
from tests.llm.corpus import assert_columns_preserved, split_words

STAGES = dict(corpus_pipeline.STAGES)
SPARK_SUBMIT_ARGS = (
    "--master local[2] --conf spark.sql.shuffle.partitions=2 pyspark-shell"
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, sample_docs):
    docs = recipe.read_documents(spark, sample_dir)
    input_dtypes, stage_counts = docs.dtypes, []
    for stage in STAGES.values():
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, sample_dir))
        first_chunks = docs.filter("start = 0") if "start" in docs.columns else docs
        stage_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(first_chunks, "doc_id"))
        )
    identified, quality_filtered, deduplicated, mixed, packed = stage_counts

    def retention_rate(quality: int) -> float:
        ids = [
            doc_id for doc_id, doc in sample_docs.items() if doc["quality"] == quality
        ]
        return sum(quality_filtered[doc_id] for doc_id in ids) / len(ids)

    def count_words(doc_counts: Counter) -> int:
        return sum(
            len(split_words(sample_docs[doc_id]["text"]))
            for doc_id in doc_counts.elements()
        )

    assert (
        set(sample_docs)
        >= set(identified)
        > set(quality_filtered)
        > set(deduplicated)
        > set(mixed)
    )
    assert retention_rate(1) > 0.98 and retention_rate(0) < 0.1
    assert (
        len({sample_docs[doc_id]["text"] for doc_id in deduplicated})
        == deduplicated.total()
    )
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(deduplicated), rel=0.01
    )
    assert max(mixed.values()) == 2 and packed == mixed


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, sample_dir, odd_docs, name
):
    result = materialize(STAGES[name](spark, odd_docs, sample_dir))
    assert not result.isEmpty()
    if name != "best_fit_packing":
        assert result.dtypes == odd_docs.dtypes
        assert_columns_preserved(result)


def test_empty_corpus_produces_no_sequences(spark, tmp_path, sample_dir):
    for table in ("documents", "labels"):
        schema = pq.read_schema(input_path(sample_dir, table))
        pq.write_table(schema.empty_table(), input_path(tmp_path, table))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("query", "table", "column", "wrong"),
    [
        (queries.language_predictions, "documents", "lang", "xx"),
        (queries.quality_scores, "labels", "quality", 0),
        (queries.toxicity_scores, "labels", "toxic", 1),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, sample_dir, query, table, column, wrong
):
    for name in ("documents", "labels"):
        subset = pq.read_table(input_path(sample_dir, name))[:300]
        pq.write_table(subset, input_path(tmp_path, name))
    before = collect_tuples(query(spark, str(tmp_path)))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in before if is_held_out}
    original = pq.read_table(input_path(tmp_path, table))
    rows = [
        r | {column: wrong} if r["doc_id"] in held_out_ids else r
        for r in original.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, original.schema), input_path(tmp_path, table)
    )
    assert collect_tuples(query(spark, str(tmp_path))) == before


def test_cli_runs_when_executors_cannot_import_library(tmp_path, sample_dir):
    script = "import sys; sys.path += [sys.argv.pop()]; import pagetide.llm.__main__ as m; m.main()"
    arguments = [
        "stored_tokens",
        "--data",
        os.path.abspath(sample_dir),
        "--output",
        "rows",
    ]
    subprocess.run(
        [
            sys.executable,
            "-c",
            script,
            *arguments,
            os.path.dirname(corpus_pipeline.__file__),
        ],
        cwd=tmp_path,
        env={**os.environ, "PYTHONPATH": "", "PYSPARK_SUBMIT_ARGS": SPARK_SUBMIT_ARGS},
        check=True,
        timeout=300,
    )
    assert len(pq.read_table(tmp_path / "rows")) == len(
        pq.read_table(input_path(sample_dir, "documents"))
    )
