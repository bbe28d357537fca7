"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a binary classifier on hashed
character n-grams. The predicted language is the one whose codeword is nearest to the predicted
bits, which tolerates a few bit errors. See Dietterich and Bakiri, "Solving Multiclass Learning
Problems via Error-Correcting Output Codes" (1995).

Decoding is loss-weighted: the distance is the sum of the per-bit losses, weighted by each bit's
reliability for the language. See Escalera, Pujol and Radeva, "On the Decoding Process in Ternary
Error-Correcting Output Codes" (2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetide.llm.hashing import GOLDEN_GAMMA, extend
from pagetide.llm.linear import sigmoid
from pagetide.llm.texts import (
    iter_chunks,
    code_points,
    map_texts,
    counts_to_segment_ids,
    with_struct_fields,
)
from pagetide.llm.training import TrainingSample, sample_labelled

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_MAX_NGRAM_LENGTH = 3
_SPACE = ord(" ")
_DESCENT_STEPS = 80
_SNIPPET_WORDS = 12
_CODE_CANDIDATES = 50
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LanguageModel:
    """ECOC language classifier.

    ``codewords`` (values -1 and 1) and ``reliability`` have one row per language. ``weights`` has
    one column per bit. ``sharpness`` is the inverse temperature of the softmax over distances.
    """

    languages: np.ndarray
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    sharpness: float = 1.0

    def predict(self, texts: pa.Array, min_lead: float) -> dict:
        """Compute the ``identify_languages`` output columns for a batch of texts."""
        features = ngram_features(texts.to_pylist(), len(self.weights))
        is_classifiable = features.any(axis=1) & (len(self.languages) > 0)
        if not is_classifiable.any():
            undetermined = [UNDETERMINED] * len(texts)
            return {
                "lang_pred": undetermined,
                "score": np.zeros(len(texts)),
                "ambiguous": is_classifiable,
            }
        margins = features.astype(np.float64) @ self.weights
        probs = self.chances(margins)
        distances = np.sort(self.distances(margins))
        is_near_tie = distances[:, 1:] < (1 + min_lead) * distances[:, :1]
        return {
            "lang_pred": np.where(
                is_classifiable, self.languages[probs.argmax(axis=1)], UNDETERMINED
            ),
            # Round off floating-point noise, which varies with the batch shape.
            "score": np.round(probs.max(axis=1) * is_classifiable, 9),
            "ambiguous": is_classifiable & is_near_tie.any(axis=1),
        }

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss between each row of ``margins`` and each codeword."""
        positive_loss = (
            np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        )
        negative_loss = (
            np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        )
        return positive_loss + negative_loss

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return per-language probabilities as a softmax over negative codeword distances."""
        distances = self.distances(margins)
        exp_logits = np.exp(
            -self.sharpness * (distances - distances.min(axis=1, keepdims=True))
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    max_rows: int = 2000,
    max_chars: int = 1000,
    num_buckets: int = 4096,
) -> LanguageModel:
    """Train a model on the ``text`` and non-null ``lang`` of at most ``max_rows`` documents."""
    labels = docs.selectExpr("doc_id", "lang AS label")
    return fit_language_model(
        sample_labelled(docs, labels, max_rows, max_chars), num_buckets
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag, using the full text.

    A prediction is ambiguous if the second-smallest codeword distance is less than
    1 + ``min_lead`` times the smallest. If the text is null or has no letters, or the model had
    no training data, the result is ``und`` with score 0 and is not ambiguous. Ties are broken by
    language name in ascending order.
    """
    return with_struct_fields(
        docs, map_texts(partial(model.predict, min_lead=min_lead), _PREDICTION_SCHEMA)
    )


def fit_language_model(
    sample: TrainingSample, num_buckets: int = 4096
) -> LanguageModel:
    """Fit the bit classifiers on a training split and estimate their reliability on a holdout."""
    languages, targets = np.unique(sample.labels, return_inverse=True)
    codebook = codewords(len(languages))
    model = LanguageModel(
        languages,
        codebook,
        np.zeros((num_buckets, codebook.shape[1])),
        np.ones(codebook.shape),
    )
    if len(languages) < 2:
        return model
    # Augment the sample with snippets so the classifiers are not overconfident on short texts.
    snippets = [
        _extract_snippet(text, index) for index, text in enumerate(sample.texts)
    ]
    batches = iter_chunks([*sample.texts, *snippets], 256)
    features = np.concatenate([ngram_features(batch, num_buckets) for batch in batches])
    running_counts = np.cumsum(np.eye(len(languages), dtype=int)[targets], axis=0)
    holdout_mask = np.tile(
        running_counts[np.arange(len(targets)), targets] % _HOLDOUT_INTERVAL == 0, 2
    )
    targets = np.tile(targets, 2)

    weights = _fit_bit_classifiers(
        features[~holdout_mask], codebook[targets[~holdout_mask]]
    )
    eval_mask = holdout_mask if holdout_mask.any() else ~holdout_mask
    margins, targets = features[eval_mask] @ weights, targets[eval_mask]
    hit_counts = np.ones(codebook.shape)
    np.add.at(hit_counts, targets, margins * codebook[targets] > 0)
    model = replace(
        model,
        weights=weights,
        reliability=hit_counts / hit_counts.sum(axis=1, keepdims=True),
    )

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.chances(margins)[np.arange(len(targets)), targets] + 1e-6
        ).sum()

    return max(
        (replace(model, sharpness=s) for s in np.geomspace(1, 16, 17)),
        key=log_likelihood,
    )


def codewords(num_languages: int) -> np.ndarray:
    """Build a codebook with one well-separated row of -1 and 1 values per language.

    For up to seven languages, use the exhaustive code, with one bit per binary split. Otherwise,
    use the best-separated of several random codes with 10 log2(num_languages) bits.
    """
    if num_languages <= 7:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 1 - 2 * (splits >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        int(np.ceil(10 * np.log2(num_languages))),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_CANDIDATES))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def ngram_features(texts: Sequence[str], num_buckets: int) -> np.ndarray:
    """Return L2-normalized hashed n-gram counts for each text, or zeros if it has no letters.

    Texts are lowercased, and each run of non-letter characters is collapsed to a single space.
    """
    padded_texts = [f" {text.lower()} " for text in texts]
    chars = code_points("".join(padded_texts))
    row_ids = counts_to_segment_ids([len(text) for text in padded_texts])
    is_letter = np.strings.isalpha(chars.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1) | (np.diff(row_ids, prepend=-1) > 0)
    symbols = np.where(is_letter, chars, _SPACE)[keep_mask].astype(np.uint64)
    row_ids = row_ids[keep_mask]

    counts = np.zeros(len(texts) * num_buckets, np.float32)
    hashes = np.full(len(row_ids) + 1, GOLDEN_GAMMA)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = extend(hashes[:-1], symbols[offset:])
        flat_indices = row_ids[offset:] * num_buckets + (
            (hashes >> 32) * num_buckets >> 32
        ).view(np.int64)
        is_valid = (
            row_ids[: len(hashes)] == row_ids[offset:] if offset else symbols != _SPACE
        )
        counts += np.bincount(flat_indices[is_valid], minlength=len(counts))
    counts = counts.reshape(len(texts), num_buckets)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def _extract_snippet(text: str, index: int) -> str:
    words = text.split()
    return " ".join(words[len(words) // 2 :][: 1 + index % _SNIPPET_WORDS])


def _fit_bit_classifiers(features: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per bit by accelerated gradient descent with early stopping."""
    targets = (bits > 0).astype(np.float32)
    weights = lookahead = np.zeros((features.shape[1], bits.shape[1]), np.float32)
    # The eigenvalues of a non-negative matrix are bounded by its maximum row sum.
    learning_rate = 4 / max((features @ features.sum(axis=0)).max(), 1)
    for step in range(_DESCENT_STEPS):
        new_weights = (
            lookahead
            - learning_rate * ((sigmoid(features @ lookahead) - targets).T @ features).T
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights.astype(np.float64)
