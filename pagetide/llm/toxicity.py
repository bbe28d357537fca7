"""Toxicity classification using an SVM with a subsequence string kernel.

The SVM is trained on labelled sentences. Each sentence is scored by its most toxic word, as in
Andrews et al., "Support Vector Machines for Multiple-Instance Learning" (2002), so harmless
words cannot dilute an insult. The kernel matches a word to a known insult despite gaps, inserted
characters or a different suffix. It uses a Nystroem approximation whose landmarks are the toxic
words and the hard negatives (the clean words most easily mistaken for them).

No blocklist is used: everything is learned from the labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagetide.llm.hashing import mix64
from pagetide.llm.linear import LinearModel, fit_logistic, fit_svm
from pagetide.llm.string_kernel import BUCKET_BITS, Nystroem, SubsequenceKernel
from pagetide.llm.terms import Terms, extract_terms, strip_boundary_markers
from pagetide.llm.texts import map_texts, counts_to_segment_ids, with_struct_fields
from pagetide.llm.training import TrainingSample, sample_labelled

_RESULT_SCHEMA = "score double, worst_word string"
# Margins below the clean class boundary add no information, so they are clipped to it.
_CLEAN_MARGIN = -1.0
_TOP_K_WORDS = 3
_SENTENCE_SHARE = 0.02
_TRAINING_PASSES = 4
_NEGATIVES_PER_PASS = 1000
_STEM_LENGTHS = range(4, 12)
# A stem is suspect if its toxic-to-clean frequency ratio is significantly above this value.
_SUSPECT_RATIO = 3.0
_STRONG_EVIDENCE_THRESHOLD = 8.0


class LabelledSentences(NamedTuple):
    """Tokenized sentences (``terms``) and their ``labels``: 1 toxic, 0 clean, -1 unknown."""

    terms: Terms
    labels: np.ndarray


@dataclass(frozen=True)
class StringSvm:
    """A trained SVM, stored as a lookup ``table`` with one weight per hashed subsequence."""

    kernel: SubsequenceKernel
    table: np.ndarray
    bias: float

    def margins(self, words: np.ndarray) -> np.ndarray:
        """Return the margin of each boundary-marked word; a positive margin means toxic."""
        return (
            self.kernel.project(words, self.table, _CLEAN_MARGIN - self.bias)
            + self.bias
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and a logistic calibration that maps a text's top margins to a probability."""

    svm: StringSvm
    calibration: LinearModel

    def score(self, texts: pa.Array) -> dict:
        """Compute the output columns of ``score_toxicity`` for a batch of texts."""
        margins, worst_words = _top_margins(self.svm, extract_terms(texts))
        return {
            "score": self.calibration.probabilities(margins),
            "worst_word": pa.array(
                strip_boundary_markers(worst_words),
                pa.string(),
                mask=margins[:, 0] <= 0,
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 2400,
    max_chars: int = 8000,
    num_landmarks: int = 384,
) -> ToxicityModel:
    """Train on at most ``max_rows`` texts whose ``label`` is 1 for toxic or 0 for clean.

    Texts may be single sentences or documents; ``label_sentences`` infers sentence-level labels.
    """
    return fit_toxicity_model(
        sample_labelled(docs, labels, max_rows, max_chars), num_landmarks
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``worst_word`` if any is toxic.

    Every word in the text is scored. Null or empty texts get the same score as fully clean ones.
    A model trained without labels always returns 0.5.
    """
    # Each distinct word is scored once per slice, so large slices avoid most repeated work.
    return with_struct_fields(
        docs, map_texts(model.score, _RESULT_SCHEMA, slice_bytes=8 << 20)
    )


def fit_toxicity_model(
    sample: TrainingSample, num_landmarks: int = 384
) -> ToxicityModel:
    """Train the SVM on the sample's sentences and calibrate it on the full documents.

    Toxic sentences are added to the calibration set with a small weight. Otherwise a single
    insult would score too low in corpora where toxic documents usually contain several.
    """
    texts = pa.array(sample.texts, pa.large_string())
    sentences, word_scores = label_sentences(texts, sample.labels)
    svm = fit_sentence_svm(sentences, word_scores, num_landmarks)
    doc_margins = _top_margins(svm, extract_terms(texts))[0]
    sentence_margins = _top_margins(svm, sentences.terms)[0][sentences.labels == 1]
    ones = np.ones(len(sentence_margins))
    sentence_weight = (
        _SENTENCE_SHARE
        * sample.weights[sample.labels == 1].sum()
        / max(len(sentence_margins), 1)
    )
    calibration = fit_logistic(
        np.concatenate([doc_margins, sentence_margins]),
        np.append(sample.labels, ones),
        np.append(sample.weights, sentence_weight * ones),
        penalty=0.3,
    )
    return ToxicityModel(svm, calibration)


def label_sentences(
    texts: pa.Array, labels: np.ndarray
) -> tuple[LabelledSentences, np.ndarray]:
    """Return weakly labelled sentences and the log-likelihood ratio of each distinct word.

    All sentences in a clean text are labelled clean. In a toxic text, the sentence with the
    highest-scoring word is labelled toxic, as is any sentence with a word that reaches
    ``_STRONG_EVIDENCE_THRESHOLD``. The rest are labelled unknown.
    """
    split_texts = pc.split_pattern_regex(texts, r"[.!?]\s|\n")
    text_ids = counts_to_segment_ids(split_texts.value_lengths().to_numpy())
    terms = extract_terms(split_texts.flatten())
    in_toxic_text = labels[text_ids] == 1
    word_scores = _word_log_likelihood_ratios(terms, in_toxic_text)

    sentence_scores = np.zeros(len(text_ids))
    np.maximum.at(sentence_scores, terms.rows, word_scores[terms.ids])
    thresholds = np.zeros(len(texts))
    np.maximum.at(
        thresholds, text_ids, np.minimum(sentence_scores, _STRONG_EVIDENCE_THRESHOLD)
    )
    sentence_labels = np.where(
        in_toxic_text, np.where(sentence_scores >= thresholds[text_ids], 1, -1), 0
    )
    return LabelledSentences(terms, sentence_labels), word_scores


def fit_sentence_svm(
    sentences: LabelledSentences,
    word_scores: np.ndarray,
    num_landmarks: int,
    penalty: float = 2.0,
) -> StringSvm:
    """Train the SVM with hard negative mining, using ``word_scores`` as the initial margins.

    Each pass uses the highest-scoring word of every toxic sentence as a positive example, and
    adds the clean words that scored highest in the previous pass as negatives.
    """
    terms = sentences.terms
    kernel = SubsequenceKernel()
    words = terms.words
    token_labels = sentences.labels[terms.rows]
    clean_counts = np.bincount(terms.ids[token_labels == 0], minlength=len(words))
    svm = StringSvm(kernel, np.zeros(1 << BUCKET_BITS, np.float32), _CLEAN_MARGIN)
    if not (token_labels == 1).any() or not clean_counts.any():
        return svm

    shuffled = np.argsort(mix64(np.arange(len(words))))
    candidates = shuffled[clean_counts[shuffled] > 0]
    negatives = np.zeros(0, int)
    margins = word_scores
    for _ in range(_TRAINING_PASSES):
        hardest = np.argsort(-margins[candidates], kind="stable")[:_NEGATIVES_PER_PASS]
        negatives = np.append(negatives, candidates[hardest])
        candidates = np.delete(candidates, hardest)
        top_positions = terms.best_places(margins, token_labels == 1, 1)[:, 0]
        toxic_counts = terms.contexts(top_positions[top_positions >= 0])
        positives = np.flatnonzero(toxic_counts)

        top_positives = positives[np.argsort(-toxic_counts[positives], kind="stable")][
            : num_landmarks // 2
        ]
        hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        feature_map = Nystroem(
            kernel, words[np.append(top_positives, hard_negatives)[:num_landmarks]]
        )
        linear_svm = fit_svm(
            feature_map.features(words[np.append(positives, negatives)]),
            np.repeat([1, 0], [len(positives), len(negatives)]),
            np.append(toxic_counts[positives], clean_counts[negatives]),
            penalty,
        )
        svm = StringSvm(kernel, feature_map.fold(linear_svm.weights), linear_svm.bias)
        margins = svm.margins(words)
    return svm


def _word_log_likelihood_ratios(terms: Terms, in_toxic_text: np.ndarray) -> np.ndarray:
    """Return each word's highest log-likelihood ratio that one of its stems is suspect."""
    toxic_counts, clean_counts = (
        terms.contexts(np.flatnonzero(in_toxic_text[terms.rows] == is_toxic))
        for is_toxic in (True, False)
    )
    odds = _SUSPECT_RATIO * (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    expected = odds / (1 + odds)
    word_scores = np.zeros(len(terms.words))
    for length in _STEM_LENGTHS:
        stem_ids = (
            pa.array(terms.words.astype(f"<U{length}"))
            .dictionary_encode()
            .indices.to_numpy()
        )
        num_toxic = np.bincount(stem_ids, toxic_counts)
        num_clean = np.bincount(stem_ids, clean_counts)
        observed = np.clip(num_toxic / (num_toxic + num_clean), 1e-9, 1 - 1e-9)
        llr = num_toxic * np.log(observed / expected) + num_clean * np.log(
            (1 - observed) / (1 - expected)
        )
        word_scores = np.maximum(word_scores, (llr * (observed > expected))[stem_ids])
    return word_scores


def _top_margins(svm: StringSvm, terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k word margins and the highest-scoring word of each text."""
    margins = svm.margins(terms.words)
    positions = terms.best_places(
        margins, (margins > _CLEAN_MARGIN + 1e-9)[terms.ids], _TOP_K_WORDS
    )
    # Position -1 means no word and indexes the appended sentinel values.
    word_ids = np.append(terms.ids, -1)[positions]
    return (
        np.append(margins, _CLEAN_MARGIN)[word_ids],
        np.append(terms.words, "")[word_ids[:, 0]],
    )
