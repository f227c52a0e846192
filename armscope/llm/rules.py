"""Quality rules: fixed limits, then gradient-boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.statistics import COUNTS, FEATURES, as_features, document_counts, labelled_features, sampling_shift

#: Statistics of which more can never make a text better.
FALLING = ("symbols", "repeated_lines", "repeated_phrases", "exclamations", "stutter")


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth as arrays: node ``n`` of tree ``t`` splits to nodes ``2n + 1`` and ``2n + 2``.

    ``feature`` and ``threshold`` have a column for each inner node, ``value`` one for each leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1; all rows walk down all trees at once, level by level."""
        trees, inner = self.feature.shape
        node = np.zeros((len(features), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(features))[:, None]
        for _ in range((inner + 1).bit_length() - 1):
            node = 2 * node + 1 + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.value[tree, node - inner].sum(axis=1))))


def grow(features: np.ndarray, labels: np.ndarray, falling: tuple[int, ...] = (), trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32, ridge: float = 5.0) -> BoostedTrees:
    """Fit trees to the gradients of the logistic loss over binned features.

    For features in ``falling``, a split's upper side may not score above its lower one, and
    the leaves below stay on their side of the midpoint; so the sum falls with the feature.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) if len(f) else np.zeros(0) for f in features.T]
    binned = np.stack([np.searchsorted(c, f, side="left") for c, f in zip(cuts, features.T)])
    total = np.full(len(labels), base)
    feature, threshold, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(len(labels), np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = (1e-6, -1, 0, 0.0)
            for f, edges in enumerate(cuts):
                if not len(edges) or not len(rows):
                    continue
                g = np.cumsum(np.bincount(binned[f, rows], slope[rows], len(edges) + 1))
                h = np.cumsum(np.bincount(binned[f, rows], weight[rows], len(edges) + 1))
                left, right = (np.clip(a / (b + ridge), low[n], high[n]) for a, b in ((g[:-1], h[:-1]), (g[-1] - g[:-1], h[-1] - h[:-1])))
                whole = np.clip(g[-1] / (h[-1] + ridge), low[n], high[n])
                worth = lambda v, a, b: 2 * v * a - v * v * (b + ridge)
                gain = worth(left, g[:-1], h[:-1]) + worth(right, g[-1] - g[:-1], h[-1] - h[:-1]) - worth(whole, g[-1], h[-1])
                if f in falling:
                    gain = np.where(right <= left, gain, -1)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    best = (float(gain[k]), f, k, float(left[k] + right[k]) / 2)
            _, f, k, middle = best
            low[2 * n + 1 : 2 * n + 3], high[2 * n + 1 : 2 * n + 3] = low[n], high[n]
            if f < 0:  # no split: every row goes to the lower side
                node[rows] = 2 * n + 1
                continue
            feature[t, n], threshold[t, n] = f, cuts[f][k]
            node[rows] = 2 * n + 1 + (binned[f, rows] > k)
            if f in falling:
                low[2 * n + 1], high[2 * n + 2] = max(low[n], middle), min(high[n], middle)
        g, h = np.bincount(node - inner, slope, leaves), np.bincount(node - inner, weight, leaves)
        value[t] = rate * np.clip(g / (h + ridge), low[inner:], high[inner:])
        total += value[t][node - inner]
    return BoostedTrees(feature, threshold, value, base)


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "quality", limit: int = 10_000) -> BoostedTrees:
    """Learn from about ``limit`` documents of each class; ``usable`` limits which (on the column ``id``).

    Scores follow the class shares among all usable labels, whatever the limit is.
    """
    features, marks = labelled_features(docs, labels, label, limit, usable)
    model = grow(features, marks, tuple(FEATURES.index(name) for name in FALLING))
    return replace(model, base=model.base + sampling_shift(labels, marks, label, usable))


def apply_rules(docs: DataFrame, model: BoostedTrees, column: str, threshold: float = 0.3, least_words: int = 50, most_repeated: int = 50, text: str = "text") -> DataFrame:
    """Add ``column``, a struct of each text's counts, ``base_failed``, ``kept`` and ``score``.

    A text fails the base rules with fewer than ``least_words`` words, or with more than
    ``most_repeated`` percent of its words in repeated 3-word windows. One that passes them
    is kept if the trees give it at least ``threshold``. NULL and empty texts have no words
    and fail. All rows and columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = COUNTS[:5]

    @F.pandas_udf(", ".join(f"{c} bigint" for c in names) + ", base_failed boolean, kept boolean, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([document_counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
        out = pd.DataFrame(counts[:, : len(names)], columns=list(names))
        out["base_failed"] = (out["n_words"] < least_words) | (100 * out["n_repeat_words"] > most_repeated * out["n_words"])
        score = shared.value.score(as_features(counts))
        out["kept"] = ~out["base_failed"] & (score >= threshold)
        out["score"] = score
        return out

    return docs.withColumn(column, judge(F.col(text)))
