"""Queries that run the operators on a directory of input tables with production parameters.

The directory contains ``documents.parquet`` and, for the classifiers, ``labels.parquet`` with the
0/1 columns ``quality`` and ``toxic``. Every query returns one row per document or document piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pagetide.functions.aggregates import named_exprs
from pagetide.llm import recipe
from pagetide.llm.compression_bands import apply_bands, fit_bands
from pagetide.llm.resharding import document_size, files_as_shards, reshard
from pagetide.llm.simhash import find_near_duplicate_groups
from pagetide.llm.text_counts import with_text_counts
from pagetide.llm.texts import word_count
from pagetide.llm.token_store import write_token_store
from pagetide.llm.training import Fold
from pagetide.sources.inputs import input_path
from pagetide.workspace import materialize, create_scratch_folder


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each document's tokens into training sequences of several allowed lengths."""
    return recipe.pack_training_sequences(recipe.read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored_docs = recipe.with_toxicity_score(
        recipe.read_documents(spark, data_dir), data_dir
    )
    return _select_predictions(scored_docs, recipe.TOXICITY_TEST_FOLD, "worst_word")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag those held out from training."""
    held_out = recipe.LANGUAGE_TEST_FOLD.holds().alias("held_out")
    predictions = recipe.languages(recipe.read_documents(spark, data_dir))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    scored_docs = recipe.with_quality_score(
        recipe.read_documents(spark, data_dir), data_dir
    )
    return _select_predictions(scored_docs, recipe.QUALITY_TEST_FOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    docs = recipe.read_documents(spark, data_dir)
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into shards of equal byte size and return each document's location."""
    old_shards = files_as_shards(spark, input_path(data_dir, "documents"))
    new_shards, _ = reshard(
        old_shards,
        old_shards.equal_capacities(recipe.NUM_SHARDS),
        create_scratch_folder(spark),
    )
    return new_shards.read().select(
        "doc_id",
        document_size().alias("size"),
        *named_exprs(text_crc32="crc32(binary(nvl(text, '')))", law="'bytes'"),
        "shard",
        "slot",
        *named_exprs(grown_shard="int(NULL)"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document passes the length, repetition and compression ratio rules."""
    docs = recipe.read_documents(spark, data_dir).select("doc_id", "text")
    evaluated_docs = apply_bands(with_text_counts(docs), fit_bands(docs))
    too_short_sql = f"n_words < {recipe.MIN_WORDS}"
    too_repetitive_sql = f"100 * n_repeat_words > {recipe.MAX_REPEAT_PERCENT} * n_words"
    return evaluated_docs.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        f"{too_short_sql} OR {too_repetitive_sql} AS base_failed",
        "NOT base_failed AND rejected_as IS NULL AS kept",
        *(
            "compression_ratio",
            "repetitive_share",
            "incompressible_share",
            "rejected_as",
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = recipe.read_documents(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    return recipe.apply_training_mix(doc_sizes, "size").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a compressed store, then read them back and compute checksums."""
    docs = recipe.read_documents(spark, data_dir)
    tokens = write_token_store(
        docs, recipe.load_default_encoder(), create_scratch_folder(spark)
    ).read()
    return tokens.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _select_predictions(
    scored_docs: DataFrame, test_fold: Fold, *extra_cols: str
) -> DataFrame:
    predicted = expr(f"int(score >= {recipe.SCORE_THRESHOLD}D) AS predicted")
    return scored_docs.select(
        "doc_id", test_fold.holds().alias("held_out"), "score", predicted, *extra_cols
    )
