"""Shared corpus fixtures for the operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from pagetide.sources.inputs import input_path
from tests.building import make_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Documents from ``make_edge_case_rows`` with conflicting columns, in three Parquet files."""
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows())
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark):
    """An empty DataFrame with the document schema."""
    return make_df(spark, DOCUMENT_SCHEMA, [])


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> dict[int, dict]:
    """Sample documents left-joined with their labels, keyed by ``doc_id``."""
    docs, labels = (
        pq.read_table(input_path(sample_dir, name)) for name in ("documents", "labels")
    )
    return {
        row["doc_id"]: row
        for row in docs.join(labels, "doc_id").sort_by("doc_id").to_pylist()
    }
