"""Counts that describe a document, and gathering them for labelled ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import sampled

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b".,;:!?"

#: The counts, in order. ``n_same_next`` are words equal to the one before.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks", "n_bangs", "n_distinct_words", "n_same_next")


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in ``words``, the first time included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside = np.zeros(len(words) + 2, bool)
    at = np.fromiter((w in often for w in windows), bool, len(windows)).nonzero()[0]
    for shift in range(3):
        inside[at + shift] = True
    return int(inside.sum())


def document_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in :data:`COUNTS`; all 0 for NULL and, but for one line, for empty texts.

    Words are what ASCII white space separates.
    """
    if text is None:
        return (0,) * len(COUNTS)
    data = text.encode()
    size = len(data)
    without = lambda chars: size - len(data.translate(None, chars))
    words, lines = data.split(), [line for line in data.split(b"\n") if line.strip()]
    distinct = len(set(words))
    same = sum(map(bytes.__eq__, words, words[1:])) if distinct < len(words) else 0
    return (
        len(words), len(text) - without(_SPACE), without(_SYMBOLS), len(lines) - len(set(lines)), repeated_words(words), data.count(b"\n") + 1,
        without(_UPPER), without(_DIGITS), without(_MARKS), data.count(b"!"), distinct, same,
    )


def with_counts(docs: DataFrame, column: str, text: str = "text") -> DataFrame:
    """Add a struct of all :data:`COUNTS` of each whole text."""

    @F.pandas_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([document_counts(t) for t in texts], columns=list(COUNTS))

    return docs.withColumn(column, counts(F.col(text)))


def as_features(counts: np.ndarray) -> np.ndarray:
    """Transform rows of :data:`COUNTS` into statistics on comparable scales.

    Sizes become logarithms, and parts of a whole become log-odds with half a count added,
    so short texts lie near the middle and no value is infinite.
    """
    c = {name: counts[:, k].astype(float) for k, name in enumerate(COUNTS)}
    odds = lambda part, whole: np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))
    letters = np.maximum(c["word_chars"], 1)
    return np.stack(
        [
            np.log1p(c["n_words"]),
            np.log((c["word_chars"] + 1) / (c["n_words"] + 1)),
            odds(c["n_symbols"], letters),
            odds(c["n_dup_lines"], c["n_lines"]),
            odds(c["n_repeat_words"], c["n_words"]),
            np.log((c["n_words"] + 1) / (c["n_lines"] + 1)),
            odds(c["n_upper"], letters),
            odds(c["n_digits"], letters),
            odds(c["n_marks"], letters),
            odds(c["n_bangs"], letters),
            odds(c["n_distinct_words"], c["n_words"]),
            odds(c["n_same_next"], c["n_words"]),
        ],
        axis=1,
    )


#: Names of the columns of :func:`as_features`.
FEATURES = ("size", "word_length", "symbols", "repeated_lines", "repeated_phrases", "line_length", "capitals", "digits", "punctuation", "exclamations", "variety", "stutter")


def _usable_labels(labels: DataFrame, label: str, usable: Column | None, id_col: str) -> DataFrame:
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    return known if usable is None else known.where(usable)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int, usable: Column | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``limit`` labelled documents of each class.

    ``usable``, on the column ``id``, limits the documents that may be learned from. The
    choice follows a hash of the id. Labels other than 0 and 1, and rows without an id, are left out. The chosen ids
    number at most a few times ``limit``, so they are sent to where the texts are.
    """
    chosen = sampled(_usable_labels(labels, label, usable, id_col), F.col("id"), F.col("label"), limit)
    return docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id").select("text", "label")


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, limit: int, usable: Column | None = None, id_col: str = "doc_id", text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample of labelled documents (see :func:`labelled_texts`)."""
    rows = with_counts(labelled_texts(docs, labels, label, limit, usable, id_col, text), "c").select("c.*", "label").collect()
    table = np.array([tuple(r) for r in rows], np.int64).reshape(-1, len(COUNTS) + 1)
    table = table[np.lexsort(table.T[::-1])]  # the same sums whatever order tasks end in
    return as_features(table[:, :-1]), table[:, -1]


def sampling_shift(labels: DataFrame, marks: np.ndarray, label: str, usable: Column | None = None, id_col: str = "doc_id") -> float:
    """What to add to log-odds learned from the sampled ``marks``, so that they hold for all usable labels.

    Classes are sampled apart, so a common class is rarer in a sample than among all labels.
    """
    counts = {r["label"]: r["count"] for r in _usable_labels(labels, label, usable, id_col).groupBy("label").count().collect()}
    good, bad = int(marks.sum()), int(len(marks) - marks.sum())
    return float(np.log(counts[1] / counts[0]) - np.log(good / bad)) if good and bad else 0.0
