"""Quality classifier using regularised quadratic discriminant analysis on document statistics.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance, and then towards
a diagonal matrix (Friedman, "Regularized discriminant analysis", 1989). Fitting needs only per-class
sums and sums of products, so it runs as one aggregation over all labelled documents without sampling.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwright.llm.arrays import to_list_array
from fundwright.llm.frames import is_broadcastable
from fundwright.llm.text_statistics import STATISTICS, transformed_statistics
from fundwright.llm.workers import map_slices, map_texts
from fundwright.operators.grouping import aggregate
from fundwright.operators.intermediate import materialize
from fundwright.operators.joins import lookup_join
from fundwright.operators.skew import key_sample

# Variance floor, so that features that are constant in training still have a positive variance.
MIN_VARIANCE = 1e-4
# Cross-validation grid. Full pooling is excluded because it would make the discriminant linear.
FOLDS = 5
POOLINGS = (0.0, 0.25, 0.5, 0.75, 0.9)
RIDGES = (0.001, 0.01, 0.1)


@dataclass(frozen=True)
class Gaussian:
    """Gaussian for one class. `factor` is its covariance's precomputed lower Cholesky factor."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis = (np.linalg.solve(self.factor, (features - self.mean).T) ** 2).sum(
            axis=0
        )
        return self.log_prior - mahalanobis / 2 - np.log(self.factor.diagonal()).sum()


@dataclass(frozen=True)
class QualityModel:
    """A fitted binary classifier with one Gaussian per quality class."""

    poor: Gaussian
    good: Gaussian

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of good quality for each row of features."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is of good quality. Null or blank texts score 0.

        Long texts are processed in full, using about six times their size in memory.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            features = transformed_statistics(texts)
            has_words = features[:, STATISTICS.index("words")] > 0
            return pa.array(self.probabilities(features) * has_words)

        return map_texts(text, score_texts, "double")


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float | None = None,
    ridge: float | None = None,
) -> QualityModel:
    """Fit a model on the `text` of all `documents` whose `doc_id` has a `label` of 1 (good) or 0.

    Other labels, null ids and extra columns are ignored. Duplicate rows count once per occurrence.
    If either class is missing, as with empty input, every text with words scores the smoothed class
    prior. Unspecified hyperparameters are selected by cross-validation on the same labels.

    Args:
        pooling: Shrinkage of each class covariance towards the pooled covariance, from 0 to 1.
        ridge: Further shrinkage towards the diagonal matrix of overall variances, from 0 to 1.
    """
    if not all(value is None or 0 <= value <= 1 for value in (pooling, ridge)):
        raise ValueError("pooling and ridge must be from 0 to 1")
    poolings = POOLINGS if pooling is None else [pooling]
    grid = list(product(poolings, RIDGES if ridge is None else [ridge]))
    examples = materialize(_build_training_examples(documents, labels))
    moments = _class_moments(examples)
    best = (
        np.argmin(_cross_validation_errors(examples, moments, grid))
        if len(grid) > 1
        else 0
    )
    return _fit_discriminant(moments.sum(axis=0), *grid[best])


def _cross_validation_errors(
    examples: DataFrame, moments: np.ndarray, grid: list[tuple]
) -> list:
    """Return the out-of-fold sum of squared errors for each hyperparameter pair in `grid`."""
    train_moments = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(FOLDS)
    ]
    models = [
        [_fit_discriminant(train, *params) for params in grid]
        for train in train_moments
    ]

    def predict(vectors: pa.Array, folds: pa.Array) -> pa.Array:
        features = vectors.flatten().to_numpy().reshape(len(vectors), -1)[:, 1:]
        scores = np.empty((len(vectors), len(grid)))
        for fold, fold_models in enumerate(models):
            mask = folds.to_numpy() == fold
            scores[mask] = np.column_stack(
                [m.probabilities(features[mask]) for m in fold_models]
            )
        return to_list_array(scores.ravel(), np.arange(len(vectors) + 1) * len(grid))

    scores = map_slices(["x", "fold"], pc.list_value_length, predict, "array<double>")
    errors = (
        f"coalesce(sum(times * pow(scores[{i}] - label, 2)), 0)"
        for i in range(len(grid))
    )
    return list(examples.withColumn("scores", scores).selectExpr(*errors).first())


def _fit_discriminant(
    moments: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *(Gaussian(log_prior, zero_mean, identity) for log_prior in log_priors)
        )

    means, covariances = map(np.array, zip(*map(_mean_and_covariance, moments)))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    variances = _mean_and_covariance(moments.sum(axis=0))[1].diagonal()
    blended_covs = (1 - pooling) * covariances + pooling * pooled_cov
    shrunk_covs = (1 - ridge) * blended_covs + np.diag(ridge * variances + MIN_VARIANCE)
    return QualityModel(
        *map(Gaussian, log_priors, means, np.linalg.cholesky(shrunk_covs))
    )


def _build_training_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return rows with `fold`, `label`, `times` (label count) and `x` (a 1, then the features).

    Text is never shuffled. A small label table is broadcast, which skips feature extraction for
    unlabelled documents. Otherwise, features are extracted first and then joined to the labels.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        vectors = np.insert(transformed_statistics(texts), 0, 1, axis=1)
        return to_list_array(
            vectors.ravel(), np.arange(len(texts) + 1) * vectors.shape[1]
        )

    valid_labels = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL")
    keys = ["doc_id", f"pmod(xxhash64(doc_id), {FOLDS}) AS fold", "INT(label) AS label"]
    label_counts = materialize(aggregate(valid_labels, keys, times="count(*)"))
    texts = documents.select("doc_id", "text")
    vector = map_texts("text", extract_features, "array<double>").alias("x")
    if is_broadcastable(label_counts):
        return texts.join(F.broadcast(label_counts), "doc_id").select(
            "fold", "label", "times", vector
        )
    return lookup_join(
        texts.select("doc_id", vector),
        label_counts,
        ["doc_id"],
        sample=key_sample(texts),
    )


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the vectors `x` for each fold and class."""
    dim = len(STATISTICS) + 1
    # With plain `posexplode`, Spark would infer a filter that recomputes the features.
    exploded = examples.selectExpr("*", "posexplode_outer(x) AS (row, own)")
    products = (F.expr(f"sum(times * own * x[{column}])") for column in range(dim))
    moments = np.zeros((FOLDS, 2, dim, dim))
    for fold, label, row, *sums in (
        exploded.groupBy("fold", "label", "row").agg(*products).collect()
    ):
        moments[fold, label, row] = sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
