"""Document quality from a regularised quadratic discriminant."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.statistics import COUNTS, as_features, document_counts, labelled_features, sampling_shift


def calibrate(values: np.ndarray, labels: np.ndarray, passes: int = 50) -> np.ndarray:
    """Weights of a logistic regression of 0/1 ``labels`` on the columns of ``values`` and a constant.

    Newton's method with a small ridge, which also settles separable data.
    """
    x = np.column_stack((values, np.ones(len(labels))))
    weights = np.zeros(x.shape[1])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (labels - p) - 0.1 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), gradient)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return weights


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Normal density of each class, kept as its mean and the inverse of its Cholesky factor."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> QuadraticDiscriminant:
        """Each class covariance is drawn by ``shrinkage`` towards the covariance of all rows, and that
        by as much towards its diagonal; a class without rows gets the density of all rows."""
        width = features.shape[1]
        pooled = np.cov(features.T) if len(features) > 1 else np.eye(width)
        pooled = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled)) + 1e-3 * np.eye(width)
        means, factors, constants = [], [], []
        for label in (0, 1):
            rows = features[labels == label]
            own = np.cov(rows.T) if len(rows) > width else pooled
            factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)
            means.append((rows if len(rows) else features).mean(axis=0) if len(features) else np.zeros(width))
            factors.append(np.linalg.inv(factor))
            constants.append(-np.log(np.diag(factor)).sum())
        raw = cls(np.array(means), np.array(factors), np.array(constants), np.array([0.0, 0.0]))
        both = len(set(labels.tolist())) == 2
        scale = calibrate(raw.difference(features)[:, None], labels) if both else np.array([0.0, np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))])
        return cls(raw.means, raw.factors, raw.constants, scale)

    def difference(self, features: np.ndarray) -> np.ndarray:
        """Log-density of class 1 less that of class 0, damped where both are remote."""
        log = [c - 0.5 * (((features - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return np.arcsinh(log[1] - log[0])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        return 1 / (1 + np.exp(-(self.difference(features) * self.scale[0] + self.scale[1])))


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality", limit: int = 10_000) -> QuadraticDiscriminant:
    """Learn from about ``limit`` documents of each class; ``usable`` limits which (on the column ``id``).

    Scores follow the class shares among all usable labels, whatever the limit is.
    """
    features, marks = labelled_features(docs, labels, label, limit, usable)
    model = QuadraticDiscriminant.fit(features, marks)
    return replace(model, scale=model.scale + [0.0, sampling_shift(labels, marks, label, usable)])


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, column: str, text: str = "text") -> DataFrame:
    """Add ``column``, the probability that a text is of good quality.

    Whole texts are scored; NULL and empty texts are texts without words. All rows and
    columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        counts = np.array([document_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        return pd.Series(shared.value.score(as_features(counts)))

    return docs.withColumn(column, score(F.col(text)))
