"""Toxicity of texts after undoing disguised spellings."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.quality import calibrate
from armscope.llm.statistics import labelled_texts, sampling_shift
from armscope.llm.tables import held

#: Letters that a sign may stand for in disguised spelling.
STANDS_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Chunks whose weight a worker remembers before it starts afresh.
REMEMBERED = 250_000
_EDGES = "\"'`.,;:!?#*$%&|<>()[]{}-_~+=/\\"
#: Three or more pieces of one or two characters in a row, whatever white space is between them.
_SPACED = re.compile(r"(?<!\S)\S{1,2}(?:\s+\S{1,2}){2,}(?!\S)")
#: Stretches of a chunk between punctuation; signs that stand for letters may be part of one.
_PART = re.compile(r"(?:[^\W_]|[$@])+")
_RUN = re.compile(r"(.)\1*", re.DOTALL)
_PLAIN = re.compile(r"[^\W\d_]*")
_DOUBLE = re.compile(r"(.)\1")
_TRIPLE = re.compile(r"(.)\1\1")
#: Signs that stand for letters, but are punctuation more often.
_MAY_BE_MARKS = "!(|+"
#: Signs at the edges of a word that may be letters of it.
_SIGNS = re.compile(r"^[$@|(+!]|[$@|+]$")
#: Numbers, amounts and punctuation: nothing in them need be a letter.
_NUMBER = re.compile(r"[$+(]?[^\w$@|]*(?:\d[^\w$@|]*)*[$+]?")
_SIZE = 28
#: 0: no letter, 1-26: a-z in either case, 27: any byte of other letters.
_CODES = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 if b >= 128 else 0 for b in range(256)], np.int32)


#: Letters that punctuation may stand for are left out of outlines, and so are the signs for them.
_OUTLINE = str.maketrans({sign: letters if letters not in "iltc" and letters != "il" else None for sign, letters in STANDS_FOR.items()} | dict.fromkeys("iltc"))
_NO_LETTER = re.compile(r"[\W\d_]+")


def outline(word: str) -> str:
    """What all readings of a word have in common, so words of other outlines can't be behind it."""
    return _RUN.sub(r"\1", _NO_LETTER.sub("", word.translate(_OUTLINE)))


@dataclass(frozen=True)
class Spelling:
    """A language model of letter triples, and the restoring of disguised words with it."""

    log: np.ndarray
    change: float = 1.0
    drop: float = 0.5
    favour: float = 5.0
    known: frozenset[str] = frozenset()
    telling: frozenset[str] = frozenset()
    begun: frozenset[str] = frozenset()
    outlines: frozenset[str] = frozenset()
    outlines_begun: frozenset[str] = frozenset()

    @classmethod
    def of(cls, docs: DataFrame, text: str = "text") -> Spelling:
        """Count the letter triples of all texts. Each partition sends one row for each triple it has seen."""

        def triples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen = np.zeros(_SIZE**3, np.int64)
            for frame in frames:
                for body in frame.iloc[:, 0]:
                    data = b"  " + (body or "").encode()
                    for k in range(0, len(data) - 2, 1 << 20):
                        c = _CODES[np.frombuffer(data[k : k + (1 << 20) + 2], np.uint8)]
                        seen += np.bincount((c[:-2] * _SIZE + c[1:-1]) * _SIZE + c[2:], minlength=_SIZE**3)
            which = np.flatnonzero(seen)
            yield pd.DataFrame({"triple": which, "n": seen[which]})

        rows = docs.select(text).mapInPandas(triples, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).collect()
        counts = np.zeros(_SIZE**3)
        for triple, n in rows:
            counts[triple] = n
        counts = counts.reshape(_SIZE, _SIZE, _SIZE)
        pairs = counts.sum(axis=0) + 0.1
        chance = (counts + 5 * pairs / pairs.sum(axis=1, keepdims=True)) / (counts.sum(axis=2, keepdims=True) + 5)
        return cls(np.log(chance))

    def knowing(self, words: Iterable[str], telling: Iterable[str]) -> Spelling:
        """The same model, which leaves ``words`` as they are and favours ``telling`` ones as readings."""
        ends = frozenset(telling)
        outlines = frozenset(map(outline, ends))
        begun, outlines_begun = (frozenset(w[:k] for w in whole for k in range(len(w) + 1)) for whole in (ends, outlines))
        return replace(self, known=frozenset(words), telling=ends, begun=begun, outlines=outlines, outlines_begun=outlines_begun)

    def suspects(self, parts: list[str]) -> list[tuple[int, int]]:
        """Where ``parts``, read together, may hold a telling word: first part and past the last one.

        Outlines begun at earlier parts are carried along, so the time grows with the number of parts.
        """
        found: list[tuple[int, int]] = []
        begun: dict[str, int] = {}
        for at, part in enumerate(parts):
            more, after = outline(part), {}
            begun.setdefault("", at)
            for so_far, start in begun.items():
                joined = _RUN.sub(r"\1", so_far + more)
                if joined in self.outlines_begun:
                    after[joined] = min(start, after.get(joined, start))
                if joined in self.outlines:
                    while found and found[-1][1] > start:
                        start = min(start, found.pop()[0])
                    found.append((start, at + 1))
            begun = after
        return found

    def restore(self, word: str) -> str:
        """The likeliest spelling behind ``word``: Viterbi over a lattice of readings.

        A letter reads as itself, a sign as any letter it stands for, or as nothing if it stands
        for none or is common punctuation, and a run of one character as one or two of it. A space or
        punctuation reads as nothing or as the end of a word, a line feed as the end of one. States are the last two letters and, while a telling word may still
        come of it, the word so far.
        """
        # Readings are kept as links to what came before, so that long runs aren't copied.
        states: dict[tuple[int, int, str | None], tuple[float, tuple]] = {(0, 0, ""): (0.0, ())}
        for match in _RUN.finditer(word):
            run, char = match[0], match[1]
            if char in " \n":
                options = [("", 0.0), (" ", 0.0)][char == "\n" :]
            else:
                readings = [(char, 0.0)] if char.isalpha() else [(r, self.change) for r in STANDS_FOR.get(char, "")]
                options = [(r * n, cost) for r, cost in readings for n in range(1, min(len(run), 2) + 1)]
                if not readings or char in _MAY_BE_MARKS:
                    options += [("", self.drop), (" ", 0.0)]
            after: dict[tuple[int, int, str | None], tuple[float, tuple]] = {}
            for (a, b, so_far), (score, made) in states.items():
                for letters, cost in options:
                    x, y, begun, total = a, b, so_far, score - cost
                    for letter in letters:
                        if letter == " ":
                            total += self.log[x, y, 0] + self.favour * (begun in self.telling)
                            x, y, begun = y, 0, ""
                            continue
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 27
                        total += self.log[x, y, z]
                        x, y = y, z
                        begun = begun + letter if begun is not None and begun + letter in self.begun else None
                    if (x, y, begun) not in after or after[x, y, begun][0] < total:
                        after[x, y, begun] = (total, (made, letters) if letters else made)
            states = after
        _, made = max(((score + self.log[a, b, 0] + self.favour * (begun in self.telling), made) for (a, b, begun), (score, made) in states.items()), key=lambda x: x[0])
        parts = []
        while made:
            made, letters = made
            parts.append(letters)
        return "".join(reversed(parts))

    def words(self, chunk: str) -> str:
        """The words in a chunk of text, in lower case and restored unless known as they stand."""
        word = chunk.lower().strip(_EDGES)
        # A word without signs or repeated letters has no other reading.
        if not _SIGNS.search(chunk) and (word in self.known or _PLAIN.fullmatch(word) and not (_DOUBLE if self.known else _TRIPLE).search(word)):
            return word
        # Signs at the edges may be letters too; numbers aren't words.
        signs = chunk.lower().strip("\"`.,;:?#*%&<>[]{}")
        if _NUMBER.fullmatch(signs):
            return word
        if not self.known:
            return " ".join(self.restore(signs).split())
        # Only telling words matter once they are known, so the rest of a long chunk isn't decoded.
        parts = [m.span() for m in _PART.finditer(signs)]
        ends = [0, *(stop for _, stop in parts)]
        starts = [*(start for start, _ in parts), len(signs)]
        found = [self.restore(signs[ends[a] : starts[b]]) for a, b in self.suspects([signs[x:y] for x, y in parts])]
        return " ".join(" ".join(found).split()) or word

    def spaced_words(self, text: str) -> list[str]:
        """Words written with white space after every letter or two.

        Two pieces that are words themselves are never joined, unless both are single characters.
        """
        found: list[str] = []
        for match in _SPACED.finditer(text):
            pieces = match[0].lower().split()
            if _NUMBER.fullmatch("".join(pieces)) or not self.known and max(map(len, pieces)) > 1:
                continue
            if self.known and all(b - a < 2 for a, b in self.suspects(pieces)):
                continue
            apart = (len(x) + len(y) > 2 and x in self.known and y in self.known for x, y in zip(pieces, pieces[1:]))
            found += self.restore(pieces[0] + "".join(("\n" if far else " ") + y for far, y in zip(apart, pieces[1:]))).split()
        return found


@dataclass(frozen=True)
class ToxicWords:
    """Evidence of each word: documents of either class that hold it."""

    counts: dict[str, tuple[int, int]]
    clean: int
    toxic: int
    spelling: Spelling
    weights: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.5, 0.25, 0.0, -3.0]))

    def weight(self, word: str, left_out: int | None = None) -> float:
        """A cautious log-odds of the word: its estimate less 1.5 standard errors, at least 0.

        ``left_out`` takes one document of that class out of the counts, for learning from it.
        """
        clean, toxic = self.counts.get(word, (0, 0))
        toxic, clean = toxic - (left_out == 1), clean - (left_out == 0)
        if toxic <= 0:
            return 0.0
        odds = np.log((toxic + 0.5) / (self.toxic + 1)) - np.log((clean + 0.5) / (self.clean + 1))
        return max(0.0, float(odds - 1.5 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))))

    def features(self, weights: np.ndarray, size: int) -> np.ndarray:
        """The three highest weights of a document's distinct words, and its size."""
        top = np.sort(np.concatenate((weights, np.zeros(3))))[:-4:-1]
        return np.append(top, np.log1p(size) / 10)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))


def distinct_words(text: str | None, spelling: Spelling) -> set[str]:
    """Restored words of a text."""
    body = text or ""
    found = {word for chunk in set(body.split()) for word in spelling.words(chunk).split()}
    found.update(spelling.spaced_words(body))
    return found


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label: str = "toxic", limit: int = 10_000) -> ToxicWords:
    """Learn spelling from all texts, and toxic words from labelled ones.

    About ``limit`` documents of each class are learned from; ``usable`` limits which (on the
    column ``id``). Only words in at least two toxic ones reach Spark's driver. How their
    weights combine is learned from the same documents, each without its own evidence.
    """
    context = docs.sparkSession.sparkContext
    texts = labelled_texts(docs, labels, label, limit, usable)
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count("*").alias("n")).collect()}

    def counted(spelling: Spelling) -> ToxicWords:
        """The words as this spelling reads them."""
        shared = context.broadcast(spelling)

        @F.pandas_udf("array<string>")
        def split(bodies: pd.Series) -> pd.Series:
            return pd.Series([sorted(distinct_words(t, shared.value)) for t in bodies])

        toxic = F.sum("label")
        found = texts.select("label", F.explode(split("text")).alias("word")).groupBy("word")
        rows = found.agg(toxic.alias("toxic"), (F.count("*") - toxic).alias("clean")).where("toxic > 1").collect()
        return ToxicWords({r["word"]: (r["clean"], r["toxic"]) for r in rows}, sizes.get(0, 0), sizes.get(1, 0), spelling)

    words = counted(Spelling.of(docs))
    if not words.clean or not words.toxic:
        return words
    # Known toxic words change how texts are read, so the words are counted again.
    words = counted(words.spelling.knowing(words.counts, (w for w in words.counts if words.weight(w))))
    known = context.broadcast(words)

    @F.pandas_udf("array<double>")
    def features(bodies: pd.Series, classes: pd.Series) -> pd.Series:
        model = known.value
        return pd.Series([model.features(np.array([model.weight(w, c) for w in distinct_words(t, model.spelling)]), len((t or "").split())) for t, c in zip(bodies, classes)])

    table = np.array(sorted([*r[0], r[1]] for r in texts.select(features("text", "label"), "label").collect()))
    weights = calibrate(table[:, :-1], table[:, -1])
    weights[-1] += sampling_shift(labels, table[:, -1], label, usable)
    return replace(words, weights=weights)


class Reader:
    """Weights of text chunks, remembered."""

    def __init__(self, model: ToxicWords) -> None:
        self.model, self.known = model, {}

    def features(self, text: str | None) -> np.ndarray:
        body = text or ""
        chunks = body.split()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, heavy = self.known, {}
        for chunk in set(chunks):
            found = known.get(chunk)
            if found is None:
                weights = {word: self.model.weight(word) for word in self.model.spelling.words(chunk).split()}
                found = known[chunk] = {word: weight for word, weight in weights.items() if weight}
            heavy.update(found)
        for word in self.model.spelling.spaced_words(body):
            heavy[word] = self.model.weight(word)
        return self.model.features(np.array(list(heavy.values())), len(chunks))


def score_toxicity(docs: DataFrame, model: ToxicWords, column: str, text: str = "text") -> DataFrame:
    """Add ``column``, the probability that a text is toxic.

    Whole texts are scored; NULL and empty texts have no words. All rows and columns are kept.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = held(name, lambda: Reader(shared.value))
        for texts in batches:
            rows = np.array([reader.features(t) for t in texts]).reshape(-1, 4)
            yield pd.Series(shared.value.score(rows))

    return docs.withColumn(column, score(F.col(text)))
