"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, JASA 1989).

A single pass converts each text into a short feature vector of transformed statistics. Each class is modelled as a
Gaussian, fitted from sums that Spark aggregates over all labelled rows, so only a few small matrices reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from tacitrec.core.scratch import stage_table
from tacitrec.functions.arrow import to_array, matrix_to_list_array, to_matrix
from tacitrec.llm.lookups import LookupTable, stage_with_row_ids
from tacitrec.llm.texts import (
    byte_view,
    sorted_unique,
    hash_shingles,
    hash_words,
    map_chunks,
    sanitize_text,
)

# The bytes in each character class. The fraction of a text in each class is a feature.
_CHARACTER_CLASSES = {
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "exclamations": b"!?",
    "stops": b".,;:",
    "line_feeds": b"\n",
}
STATISTIC_NAMES = (
    "words",
    "brevity",
    "word_length",
    "byte_entropy",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    *_CHARACTER_CLASSES,
)

# Added to every variance to keep the covariance matrix invertible when a feature is constant in the training data.
_MIN_VARIANCE = 1e-6


def text_statistics(text: Column | str) -> Column:
    """Compute the features in :data:`STATISTIC_NAMES` over the full text, treating null as empty.

    All values are finite. To stabilise variance, counts are log-transformed and ratios use the arcsine square root.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        return map_chunks(_compute_chunk_statistics, texts, 1 << 21)

    return compute_statistics(sanitize_text(text))


def _compute_chunk_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = byte_view(texts)
    class_masks = np.array(
        [
            [byte in members for byte in range(256)]
            for members in _CHARACTER_CLASSES.values()
        ],
        float,
    )
    rows = [
        _compute_document_statistics(data[start:end], words, class_masks)
        for (start, end), words in zip(pairwise(offsets), hash_words(texts))
    ]
    return matrix_to_list_array(
        np.array(rows).reshape(len(texts), len(STATISTIC_NAMES))
    )


def _compute_document_statistics(
    data: np.ndarray, words: np.ndarray, class_masks: np.ndarray
) -> list[float]:
    byte_freqs = np.bincount(data, minlength=256) / max(len(data), 1)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    trigrams = hash_shingles(words, 3)
    lines = [line for line in data.tobytes().split(b"\n") if line.strip()]
    ratios = [
        (len(words) - len(sorted_unique(words))) / max(len(words), 1),
        (len(trigrams) - len(sorted_unique(trigrams))) / max(len(trigrams), 1),
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(data), 1),
        *(class_masks @ byte_freqs),
    ]
    return [
        math.log1p(len(words)),
        1 / math.sqrt(1 + len(words)),
        math.log1p(len(data) / max(len(words), 1)),
        -float(nonzero_freqs @ np.log(nonzero_freqs)),
        *(math.asin(math.sqrt(min(ratio, 1))) for ratio in ratios),
    ]


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian, with its covariance stored as a precomputed inverse Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """A binary classifier with one Gaussian for label 0 (``bad``) and one for label 1 (``good``)."""

    bad: Gaussian
    good: Gaussian

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 versus label 0 for each row of a feature matrix."""
        return self.good.log_density(features) - self.bad.log_density(features)

    def log_odds_of(self, statistics: Column | str) -> Column:
        """Return the log-odds of label 1 versus label 0 for a column of feature vectors."""

        @arrow_udf("double")
        def compute_log_odds(vectors: pa.Array) -> pa.Array:
            return pa.array(self.log_odds(to_matrix(vectors)))

        return compute_log_odds(statistics)


@dataclass(frozen=True)
class RegularizationConfig:
    """Settings for covariance regularisation and label noise filtering.

    Attributes:
        pooling: the weight of the covariance pooled over both classes.
        shrinkage: the weight of the diagonal matrix of overall variances.
        refits: the number of times to refit, excluding rows that the previous fit misclassified. A few junk texts
            mislabelled as good would otherwise widen the good class until it covers junk.
    """

    pooling: float = 0.01
    shrinkage: float = 0.01
    refits: int = 2


def fit_discriminant(
    examples: DataFrame,
    num_features: int = len(STATISTIC_NAMES),
    settings: RegularizationConfig = RegularizationConfig(),
) -> QuadraticDiscriminant:
    """Fit the classifier on all rows of ``statistics`` (vectors of length ``num_features``) and ``label`` (0 or 1).

    If either class has no rows, both get the same Gaussian and predictions depend only on the smoothed class priors.
    """
    model = _fit_from_moments(
        _compute_class_moments(examples, num_features, None), settings
    )
    for _ in range(settings.refits):
        moments = _compute_class_moments(examples, num_features, model)
        if not moments[:, 0, 0].all():
            break
        model = _fit_from_moments(moments, settings)
    return model


def _compute_class_moments(
    examples: DataFrame, num_features: int, model: QuadraticDiscriminant | None
) -> np.ndarray:
    """Sum z z^T per label, where z = [1, *features]. If ``model`` is given, skip the rows it misclassifies."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, num_features + 1, num_features + 1))
        for batch in batches:
            features = to_matrix(batch["statistics"])
            labels = to_array(batch["label"])
            is_included = (model.log_odds(features) > 0) == labels if model else True
            for label in (0, 1):
                augmented = np.insert(
                    features[is_included & (labels == label)], 0, 1, axis=1
                )
                sums[label] += augmented.T @ augmented
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": sums.ravel()[nonzero_indices]}
        )

    partial_sums = examples.select("statistics", "label").mapInArrow(
        aggregate_partition, "cell bigint, total double"
    )
    moments = np.zeros((2, num_features + 1, num_features + 1))
    for flat_index, total in partial_sums.groupBy("cell").agg(F.sum("total")).collect():
        moments.flat[flat_index] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    return averages[0, 1:], averages[1:, 1:] - np.outer(
        averages[0, 1:], averages[0, 1:]
    )


def _fit_from_moments(
    moments: np.ndarray, settings: RegularizationConfig
) -> QuadraticDiscriminant:
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall = _mean_and_covariance(moments.sum(axis=0))
    class_params = (
        [_mean_and_covariance(matrix) for matrix in moments]
        if counts.all()
        else [overall, overall]
    )
    pooled = sum(
        prior * covariance for prior, (_, covariance) in zip(priors, class_params)
    )
    diagonal = np.diag(settings.shrinkage * np.diag(overall[1]) + _MIN_VARIANCE)

    def build_gaussian(
        prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> Gaussian:
        blended = (1 - settings.pooling) * covariance + settings.pooling * pooled
        cholesky_factor = np.linalg.cholesky(
            (1 - settings.shrinkage) * blended + diagonal
        )
        return Gaussian(math.log(prior), mean, np.linalg.inv(cholesky_factor))

    return QuadraticDiscriminant(
        *(build_gaussian(prior, *params) for prior, params in zip(priors, class_params))
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    settings: RegularizationConfig = RegularizationConfig(),
) -> DataFrame:
    """Train on the labelled documents and return the id, ``log_odds`` and ``score`` (0 to 1) of every row.

    Null text is scored as empty. Labels that are null, not 0 or 1, or have no matching document are ignored. Labels
    are deduplicated, and an id with both labels contributes to both classes. Duplicate documents and documents with
    a null id each get an output row. If there are no labels, every score is 0.5. Other columns are not read.
    """
    features = documents.select(
        col(id_column).alias("id"), text_statistics(text_column).alias("statistics")
    )
    features = stage_with_row_ids(features, "text-statistics")
    label_lookup = labels.select(
        col(id_column).alias("id"), col(label_column).try_cast("int").alias("label")
    )
    label_lookup = LookupTable.of(
        label_lookup.filter("label IN (0, 1)").distinct(), "quality-labels"
    )
    examples = stage_table(label_lookup.onto(features, "id"), "quality-examples")
    label_lookup.folder.remove()
    model = fit_discriminant(examples.table, settings=settings)
    examples.folder.remove()
    scored = features.select("id", model.log_odds_of("statistics").alias("log_odds"))
    return scored.select(
        col("id").alias(id_column),
        "log_odds",
        expr("1 / (1 + exp(-log_odds)) AS score"),
    )
