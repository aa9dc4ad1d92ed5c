"""Quality classifier using regularised quadratic discriminant analysis (Friedman, 1989) on document-level features.

Spark aggregates the labelled documents into a mean vector and a covariance matrix for each of the two classes. Training
shuffles only features, never text, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    covar_pop,
    posexplode,
)

from waypost.llm import arrays
from waypost.llm.documents import examples
from waypost.llm.memory import release_memory
from waypost.llm.steps import limit_arrow_batch_size

# Shrinkage of each class covariance, first towards the pooled covariance and then towards its own diagonal.
POOLING = 0.25
DECORRELATION = 0.25

# Fraction of each feature's total variance added to the diagonal, since some features barely vary within a class.
RIDGE = 0.1

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_TYPE_PATTERNS = {
    "long": r"^.{4}",
    "shouted": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "letterless": r"^\PL+$",
    "decorated": r"[#*$%&|<>!?]",
    "closing": r"[\pL\pN][.,]$",
}
RATIO_FEATURES = (*WORD_TYPE_PATTERNS, "stuttered", "repeated_pairs")
FEATURE_NAMES = ("word_length", *RATIO_FEATURES)

# Smooth the features with pseudo-counts from typical prose, so that very short texts do not get extreme values.
PRIOR_WORDS = 12
FEATURE_PRIORS = {"word_length": 5.0, "long": 0.6, "closing": 0.12}


def statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, in ``FEATURE_NAMES`` order.

    To stabilise variance, word length is log-transformed and ratios use the arcsine square root transform.
    """
    vocab, word_ids, offsets = arrays.split_words(texts)
    vocab, word_counts = pa.array(vocab, pa.binary()).view(pa.string()), np.diff(
        offsets
    )
    text_ids = np.repeat(np.arange(len(texts)), word_counts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return np.diff(
            arrays.lengths_to_offsets(
                vocab_values.to_numpy(zero_copy_only=False)[word_ids]
            )[offsets]
        )

    starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    adjacent_repeats = np.bincount(
        text_ids[starts[word_ids[starts] == word_ids[starts + 1]]], minlength=len(texts)
    )
    bigram_ids = (
        pa.array(word_ids[starts].astype(np.int64) << 32 | word_ids[starts + 1])
        .dictionary_encode()
        .indices
    )
    text_bigrams = np.sort(text_ids[starts] << 32 | bigram_ids.to_numpy())
    bigram_repeats = np.bincount(
        text_bigrams[~arrays.changes(text_bigrams)] >> 32, minlength=len(texts)
    )

    type_counts = [
        sum_per_text(pc.match_substring_regex(vocab, pattern))
        for pattern in WORD_TYPE_PATTERNS.values()
    ]
    totals = np.column_stack(
        [
            sum_per_text(pc.utf8_length(vocab)),
            *type_counts,
            adjacent_repeats,
            bigram_repeats,
        ]
    )
    prior = np.array([FEATURE_PRIORS.get(name, 0.0) for name in FEATURE_NAMES])
    smoothed = (totals + PRIOR_WORDS * prior) / (word_counts[:, None] + PRIOR_WORDS)
    return np.column_stack(
        [np.log(smoothed[:, 0]), np.arcsin(np.sqrt(smoothed[:, 1:]))]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. ``whitener`` is the covariance's inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), math.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance, omitting the constant classes share."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.whitener.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """The fraction of good examples, and the (bad, good) class densities if the training data had both classes."""

    good_share: float
    densities: tuple[ClassDensity, ...] = ()

    @classmethod
    def from_moments(
        cls,
        counts: np.ndarray,
        means: np.ndarray,
        covariances: np.ndarray,
        pooling: float,
        decorrelation: float,
    ) -> QualityModel:
        """Build a model from the (bad, good) class moments, regularising the covariances."""
        priors = counts / counts.sum()
        pooled = np.tensordot(priors, covariances, axes=1)
        variances = np.diag(pooled) + priors @ np.square(means - priors @ means) + 1e-6
        damping = 1 - decorrelation * (1 - np.eye(len(pooled)))
        regularised = (
            (1 - pooling) * covariances + pooling * pooled
        ) * damping + RIDGE * np.diag(variances)
        return cls(priors[1], tuple(map(ClassDensity.of, priors, means, regularised)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each feature vector."""
        if not self.densities:
            return np.full(len(features), self.good_share)
        log_bad, log_good = (
            density.log_density(features) for density in self.densities
        )
        return np.exp(-np.logaddexp(0, log_bad - log_good))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = POOLING,
    decorrelation: float = DECORRELATION,
) -> QualityModel:
    """Fit the classifier on the documents labelled 0 or 1 in ``label_col``, joining on ``doc_id``.

    Null ids, other label values and ids with conflicting labels are ignored. Labels are deduplicated, but documents are
    not. If only one class remains, every text is scored as that class; if none remains, every text is scored as good.
    """
    if not (0 <= pooling <= 1 and 0 <= decorrelation <= 1):
        raise ValueError("pooling and decorrelation must be within [0, 1]")
    dim = len(FEATURE_NAMES)

    @arrow_udf("array<double>")
    def featurise(texts: pa.Array) -> pa.Array:
        release_memory()
        return arrays.list_array(
            statistics(texts).ravel(), np.arange(len(texts) + 1) * dim
        )

    covariances = array(*(covar_pop("value", col("point")[i]) for i in range(dim)))
    moments = sorted(
        examples(
            limit_arrow_batch_size(docs).select(
                "doc_id", featurise("text").alias("point")
            ),
            labels,
            label_col,
        )
        .select("good", "point", posexplode("point").alias("statistic", "value"))
        .groupBy("good", "statistic")
        .agg(count("*"), avg("value"), covariances)
        .collect()
    )
    if len(moments) < 2 * dim:
        return QualityModel(float(all(row.good for row in moments)))
    counts, means, covariance_rows = (
        np.array(column) for column in list(zip(*moments))[2:]
    )
    return QualityModel.from_moments(
        counts[::dim],
        means.reshape(2, dim),
        covariance_rows.reshape(2, dim, dim),
        pooling,
        decorrelation,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its ``text``.

    Null text is treated as empty. Rows are scored independently, so identical texts get the same score regardless of
    other columns. Empty input gives an empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        release_memory()
        return pa.array(model.probability(statistics(texts)))

    return limit_arrow_batch_size(docs).withColumn("score", score("text"))
