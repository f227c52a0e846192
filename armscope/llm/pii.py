"""Personal data in texts: fixed patterns, and a semi-Markov model for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import sampled

KINDS = ("email", "ip", "card", "phone")
#: Tokens that one entity may span.
LONGEST = 24

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Each match can only begin where a run of digits does, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9]+|@|[(\[{] ?at ?[)\]}]| dot ", re.IGNORECASE)
_TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\S\n]+|.", re.DOTALL)
#: As many tokens of one line as an entity may span; reads the same from either end.
_REACH = re.compile(rf"(?:[^\W\d_]++|[0-9]++|[^\S\n]++|[^\n]){{0,{LONGEST}}}+")
_AT = re.compile(r" ?@ ?| ?[(\[{] ?at ?[)\]}] ?| at (?=\S+ dot )", re.IGNORECASE)
_DOT = re.compile(r"\.| dot | ?[(\[{] ?dot ?[)\]}] ?", re.IGNORECASE)

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """(kind, start, end) of what the fixed patterns find, by kind and start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        low = at
        while low > end and (text[low - 1].isascii() and (text[low - 1].isalnum() or text[low - 1] in "._%+-")):
            low -= 1
        if low < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((0, low, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return found


def span_features(text: str, start: int, end: int) -> list[float]:
    """What the model knows of a candidate as a whole, its length and edges included."""
    span = text[start:end]
    digits = "".join(_DIGIT.findall(span))
    groups = re.findall("[0-9]+", span)
    bare = not any(map(str.isalpha, span))
    sides = _AT.split(span)
    named = len(sides) == 2 and len(_DOT.split(sides[1])) > 1
    local = named and re.fullmatch(r"[\w.%+-]+", sides[0]) is not None
    domain = named and all(re.fullmatch(r"[A-Za-z0-9-]+", part) for part in _DOT.split(sides[1]))
    cut = (start > 0 and text[start - 1].isalnum() and span[0].isalnum()) or (end < len(text) and text[end].isalnum() and span[-1].isalnum())
    return [
        1.0,
        float(local and domain),
        float(named and not (local and domain)),
        float(bare and len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups) and len(_DOT.findall(span)) == 3),
        float(bare and 16 <= len(digits) <= 19 and passes_luhn(digits)),
        float(bare and 16 <= len(digits) <= 19),
        float(bare and 8 <= len(digits) <= 15 and (span[0] == "+" or span[:2] == "00")),
        float(bare and 8 <= len(digits) <= 15),
        float(cut),
        float(not span[-1].isalnum() or not (span[0].isalnum() or span[0] == "+")),
        min(end - start, 100) / 20,
    ]


@dataclass
class Lattice:
    """Candidate spans of a stretch of text over its tokens."""

    size: int
    first: np.ndarray
    last: np.ndarray
    bounds: list[tuple[int, int]]
    features: np.ndarray

    @classmethod
    def of(cls, text: str) -> Lattice:
        tokens = [m.span() for m in _TOKEN.finditer(text)]
        spaced = [text[a:b].isspace() for a, b in tokens]
        signs = np.concatenate(([0], np.cumsum([bool(re.search("[0-9@]", text[a:b])) or text[a:b].lower() in ("at", "dot") for a, b in tokens])))
        rows = [
            (i, j, tokens[i][0], tokens[j - 1][1])
            for i in range(len(tokens)) if not spaced[i]
            for j in range(i + 1, min(i + LONGEST, len(tokens)) + 1) if not spaced[j - 1] and signs[j] > signs[i] and "\n" not in text[tokens[i][0] : tokens[j - 1][1]]
        ]
        width = len(span_features("0", 0, 1))
        features = np.array([span_features(text, a, b) for _, _, a, b in rows]).reshape(-1, width)
        return cls(len(tokens), np.array([r[0] for r in rows], int), np.array([r[1] for r in rows], int), [r[2:] for r in rows], features)

    def expected(self, weights: np.ndarray) -> np.ndarray:
        """Chance of each span and kind over all segmentations, by forward and backward passes."""
        scores = self.features @ weights.T
        total = np.logaddexp.reduce(scores, axis=1) if len(scores) else np.zeros(0)
        ahead, behind = np.zeros(self.size + 1), np.zeros(self.size + 1)
        ends, starts = self._by(self.last), self._by(self.first)
        for j in range(1, self.size + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.first[ends[j]]] + total[ends[j]])])
        for i in range(self.size - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[self.last[starts[i]]] + total[starts[i]])])
        return np.exp(scores + (ahead[self.first] + behind[self.last] - ahead[-1])[:, None])

    def _by(self, where: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(where, kind="stable")
        return np.split(order, np.searchsorted(where[order], np.arange(1, self.size + 1)))

    def best(self, weights: np.ndarray) -> list[Span]:
        """The likeliest segmentation's entities: kind, start and end."""
        scores = self.features @ weights.T
        ends = self._by(self.last)
        value, back = np.zeros(self.size + 1), [None] * (self.size + 1)
        for j in range(1, self.size + 1):
            value[j] = value[j - 1]
            for s in ends[j]:
                kind = int(scores[s].argmax())
                if value[self.first[s]] + scores[s, kind] > value[j]:
                    value[j], back[j] = value[self.first[s]] + scores[s, kind], (kind, s)
        found, j = [], self.size
        while j > 0:
            if back[j]:
                kind, s = back[j]
                found.append((kind, *self.bounds[s]))
                j = self.first[s]
            else:
                j -= 1
        return found[::-1]


def _respelled(kind: int, span: str) -> list[str]:
    """Other spellings of an entity that the fixed patterns miss."""
    if kind == 0:
        return [span.replace("@", " (at) ").replace(".", " dot "), span.replace("@", " [at] "), span.replace("@", " at ").replace(".", " dot ")]
    if kind == 1:
        return [span.replace(".", " dot "), span.replace(".", "(dot)")]
    if kind == 2:
        digits = re.sub("[^0-9]", "", span)
        return [sep.join(digits[k : k + 4] for k in range(0, len(digits), 4)) for sep in (".", "  ", "/")]
    return [f"00{span[1:]}", span.replace(" ", " / ")]


def examples(texts: list[str]) -> list[tuple[str, Span | None]]:
    """Stretches of text with one entity, as written and respelled, and the same with a wrong check digit or part."""
    out: list[tuple[str, Span | None]] = []
    for text in texts:
        for kind, start, end in fixed_spans(text):
            before, span, after = text[max(0, start - 20) : start], text[start:end], text[end : end + 20]
            if _SIGN.search(before + " " + after):
                continue
            for spelling in (span, *_respelled(kind, span)):
                out.append((before + spelling + after, (kind, len(before), len(before) + len(spelling))))
            out.append((f"{before} at {after}", None))
            if kind in (1, 2):
                wrong = span[:-1] + str((int(span[-1]) + 1) % 10) if kind == 2 else f"{span}9999"
                out.append((before + wrong + after, None))
    return out


def learn(stretches: list[tuple[str, Span | None]], passes: int = 40, ridge: float = 0.02) -> np.ndarray:
    """Weights of each kind's span features, by gradient ascent on the chance of the right segmentation."""
    width = len(span_features("0", 0, 1))
    weights = np.zeros((len(KINDS), width))
    weights[:, 0] = -4
    known = []
    for text, right in stretches:
        lattice = Lattice.of(text)
        target = np.zeros((len(lattice.features), len(KINDS)))
        if right:
            if right[1:] not in lattice.bounds:
                continue
            target[lattice.bounds.index(right[1:]), right[0]] = 1
        known.append((lattice, target))
    speed = np.full_like(weights, 1e-6)
    for _ in range(passes if known else 0):
        slope = sum((target - lattice.expected(weights)).T @ lattice.features for lattice, target in known) / len(known) - ridge * weights / len(known)
        speed += slope**2
        weights += slope / np.sqrt(speed)
    return weights


def fit(docs: DataFrame, text: str = "text", id_col: str = "doc_id", limit: int = 3000, stretches: int = 240) -> np.ndarray:
    """Learn the model from what the fixed patterns find in about ``limit`` documents with a digit or at sign.

    At most ``stretches`` short stretches of text reach Spark's driver. Without any, the
    model finds nothing.
    """

    @F.pandas_udf("array<string>")
    def around(texts: pd.Series) -> pd.Series:
        return pd.Series([[t[max(0, a - 24) : b + 24] for _, a, b in fixed_spans(t)] for t in texts])

    some = sampled(docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")), F.col("id"), None, 20 * limit).where(F.col("text").rlike("[0-9@]"))
    found = some.select(F.explode(around("text")).alias("near")).distinct().orderBy(F.xxhash64("near")).limit(stretches // 3).collect()
    return learn(examples([r[0] for r in found])[:stretches])


def _reach_back(text: str, end: int) -> int:
    """Where the tokens that :data:`_REACH` finds before ``end`` begin."""
    size = 128
    while True:
        before = text[max(0, end - size) : end][::-1]
        length = _REACH.match(before).end()
        if length < len(before) or size >= end:
            return end - length
        size *= 8


def find_more(text: str, known: list[Span], weights: np.ndarray) -> list[Span]:
    """Entities that the model finds outside ``known`` ones.

    It reads as many tokens around digits, at signs and their spelled-out forms as an entity may
    span; every entity holds one of these.
    """
    taken = sorted((a, b) for _, a, b in known)
    stretches: list[list[int]] = []
    for sign in _SIGN.finditer(text):
        high = _REACH.match(text, sign.end()).end()
        if stretches and (sign.start() <= stretches[-1][1] or _reach_back(text, sign.start()) <= stretches[-1][1]):
            stretches[-1][1] = high
        else:
            stretches.append([_reach_back(text, sign.start()), high])
    found = []
    for low, high in stretches:
        for a, b in [*((a, b) for a, b in taken if b > low and a < high), (high, high)]:
            if a > low and _SIGN.search(text, low, a):
                found += [(k, s + low, e + low) for k, s, e in Lattice.of(text[low:a]).best(weights)]
            low = max(low, b)
    return found


def find_personal_data(docs: DataFrame, weights: np.ndarray, column: str, text: str = "text") -> DataFrame:
    """Add ``column``: ``fixed`` and ``spans``, arrays of (kind, start, stop) in code points.

    ``fixed`` holds what the fixed patterns find, ``spans`` that and what the model adds,
    both in the order of :data:`KINDS` and then by start. Whole texts are read; NULL and empty
    ones hold nothing. All rows and columns are kept.
    """
    span = "array<struct<kind:string,start:int,stop:int>>"

    @F.pandas_udf(f"fixed {span}, spans {span}")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda found: [{"kind": KINDS[k], "start": a, "stop": b} for k, a, b in sorted(found)]
        for texts in batches:
            rows = []
            for body in texts:
                fixed = fixed_spans(body) if body else []
                rows.append((named(fixed), named(fixed + find_more(body, fixed, weights)) if body else []))
            yield pd.DataFrame(rows, columns=["fixed", "spans"])

    return docs.withColumn(column, spans(F.col(text)))
