"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves the input schema. Rows with a null id, language or source
are processed like any other row, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from pagetide.llm import recipe
from pagetide.llm.language_id import UNDETERMINED
from pagetide.llm.mixing import repeat_rows
from pagetide.llm.simhash import drop_near_duplicates
from pagetide.llm.texts import word_count
from pagetide.session import build_session
from pagetide.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    The language model is trained on ``lang``. If no row is labeled, all documents are dropped.
    """
    predictions = recipe.languages(_wrap_rows(docs, "doc_id", "text", "lang"))
    return predictions.filter(
        f"lang_pred != '{UNDETERMINED}' AND NOT ambiguous"
    ).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    scored = recipe.with_quality_score(_wrap_rows(docs, "text"), sf_dir)
    return scored.filter(col("score") >= recipe.SCORE_THRESHOLD).select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts with no words form a single cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so each source, including null, has its target word share."""
    mixed = recipe.apply_training_mix(
        _wrap_rows(docs, "doc_id", "text", "source"), word_count()
    )
    return repeat_rows(mixed).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's tokens into sequences. Null or empty text uses only its end token."""
    return recipe.pack_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = recipe.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a struct, so operators cannot overwrite it."""
    return docs.select(*columns, struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument("--output", required=True, help="new folder for the placements")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)
