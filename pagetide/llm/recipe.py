"""Production parameters shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pagetide.llm.compression_classifier import score_quality, train_quality_model
from pagetide.llm.language_id import identify_languages, train_language_model
from pagetide.llm.mixing import assign_cyclic_weights, mix_sources
from pagetide.llm.packing import attention_costs, pack_documents
from pagetide.llm.tokens import Encoder, load_encoder, token_count, tokenizer_path
from pagetide.llm.toxicity import score_toxicity, train_toxicity_model
from pagetide.llm.training import Fold
from pagetide.sources.inputs import input_path

# Folds held out from each model's training data for evaluation.
LANGUAGE_TEST_FOLD = Fold(1, of=3)
QUALITY_TEST_FOLD = Fold(0, of=5)
TOXICITY_TEST_FOLD = Fold(2, of=4)
SCORE_THRESHOLD = 0.3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192)
NUM_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def labels(
    spark: SparkSession, data_dir: str, label_col: str, test_fold: Fold
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels, excluding ``test_fold``."""
    all_labels = spark.read.parquet(input_path(data_dir, "labels"))
    return all_labels.filter(~test_fold.holds()).selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def languages(docs: DataFrame) -> DataFrame:
    """Add language predictions from a model trained on the ``lang`` column of ``docs``."""
    return identify_languages(
        docs, train_language_model(docs.filter(~LANGUAGE_TEST_FOLD.holds()))
    )


def with_quality_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a quality ``score`` from a model trained on the labelled corpus in ``data_dir``."""
    spark = docs.sparkSession
    train_labels = labels(spark, data_dir, "quality", QUALITY_TEST_FOLD)
    return score_quality(
        docs, train_quality_model(read_documents(spark, data_dir), train_labels)
    )


def with_toxicity_score(docs: DataFrame, data_dir: str) -> DataFrame:
    """Add a toxicity ``score`` from a model trained on the labelled corpus in ``data_dir``."""
    spark = docs.sparkSession
    train_labels = labels(spark, data_dir, "toxic", TOXICITY_TEST_FOLD)
    return score_toxicity(
        docs, train_toxicity_model(read_documents(spark, data_dir), train_labels)
    )


def load_default_encoder() -> Encoder:
    """Load the default tokenizer from the ``TOKENIZER_DIR`` directory."""
    return load_encoder(tokenizer_path(TOKENIZER_FILE), EOS_TOKEN_ID)


def apply_training_mix(docs: DataFrame, size: Column | str) -> DataFrame:
    """Add each document's number of ``copies`` in the training mix."""
    return mix_sources(
        docs, size, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack the tokens of ``docs`` into training sequences and return their placements."""
    num_tokens = token_count(docs.sparkSession, load_default_encoder())
    return pack_documents(docs, num_tokens, attention_costs(SEQUENCE_LENGTHS))
