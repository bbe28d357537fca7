"""A compression-based text quality classifier.

One zstandard dictionary is trained on good text and one on bad. A document is compressed with
each, and the bytes saved by the good dictionary per byte of text are calibrated to a probability.
See Marton, Wu and Hellerstein, "On Compression-Based Text Classification" (2005).

Documents are compressed in short chunks. In one long frame, the text's own history would soon
outweigh either dictionary, and only the start of a document would affect the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor

from pagetide.llm.dictionaries import load_dictionary, train_dictionary
from pagetide.llm.linear import LinearModel, fit_logistic
from pagetide.llm.texts import as_bytes, iter_chunks, map_texts
from pagetide.llm.training import TrainingSample, sample_labelled

_CHUNK_BYTES = 512
_LEVEL = 3
# Smoothing term added to each length, so that chance savings cannot dominate a short text's score.
_PRIOR_BYTES = 128


@dataclass(frozen=True)
class QualityDictionaries:
    """Compression dictionaries trained on ``good`` and ``bad`` text."""

    good: bytes
    bad: bytes

    def evidence(self, texts: Sequence[bytes]) -> np.ndarray:
        """Compute two features per text: percent saved by the good dictionary and inverse length."""
        good_sizes, bad_sizes = (
            _compressed_sizes(texts, dictionary) for dictionary in (self.good, self.bad)
        )
        lengths = np.array([len(text) + _PRIOR_BYTES for text in texts])
        return np.column_stack(
            [100 * (bad_sizes - good_sizes) / lengths, 10 * _PRIOR_BYTES / lengths]
        )


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and a logistic model that calibrates their compressed size difference."""

    dictionaries: QualityDictionaries
    calibration: LinearModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in the batch is good."""
        return self.calibration.probabilities(
            self.dictionaries.evidence(as_bytes(texts))
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_chars: int = 3000,
    dictionary_bytes: int = 32_768,
) -> QualityModel:
    """Train on at most ``max_rows`` documents whose ``label`` is 1 (good) or 0 (bad)."""
    return fit_quality_model(
        sample_labelled(docs, labels, max_rows, max_chars), dictionary_bytes
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is good. Rows are scored independently.

    Null and empty texts carry no signal and score like the shortest labelled texts. A model
    trained without labels always returns 0.5.
    """
    return docs.withColumn("score", map_texts(model.score, "double"))


def fit_quality_model(
    sample: TrainingSample, dictionary_bytes: int = 32_768
) -> QualityModel:
    """Train the dictionaries on half of each class and calibrate on the held-out half.

    A dictionary contains fragments of its training texts, so calibrating on those would leak data.
    Lines that occur in both classes, such as licences, are excluded from both dictionaries.
    """
    texts = [text.encode() for text in sample.texts]
    class_indices = [np.flatnonzero(sample.labels == label) for label in (1, 0)]
    good_lines, bad_lines = (
        {line for i in indices for line in texts[i].splitlines()}
        for indices in class_indices
    )

    def train_class_dictionary(
        indices: np.ndarray, excluded_lines: set[bytes]
    ) -> bytes:
        lines = (line for i in indices[::2] for line in texts[i].splitlines())
        training_text = b"\n".join(line for line in lines if line not in excluded_lines)
        return train_dictionary(
            list(iter_chunks(training_text, _CHUNK_BYTES)), dictionary_bytes, _LEVEL
        )

    dictionaries = QualityDictionaries(
        *map(train_class_dictionary, class_indices, (bad_lines, good_lines))
    )
    holdout = np.concatenate(
        [indices[1::2] if len(indices) > 1 else indices for indices in class_indices]
    )
    features = dictionaries.evidence([texts[i] for i in holdout])
    calibration = fit_logistic(
        features, sample.labels[holdout], sample.weights[holdout], penalty=0.1
    )
    return QualityModel(dictionaries, calibration)


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = ZstdCompressor(
        _LEVEL, load_dictionary(dictionary), write_dict_id=False
    ).compress
    return np.array(
        [
            sum(map(len, map(compress, iter_chunks(text, _CHUNK_BYTES))))
            for text in texts
        ]
    )
