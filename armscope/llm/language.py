"""Language identification with piece unigrams, summed over all ways to segment a word."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import held, sampled

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
_SPLIT = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Words whose scores a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Texts whose new words are scored together.
TOGETHER = 250


def _chunks(text: str | None) -> list[bytes]:
    """The text in lower case, split at all ASCII characters that aren't letters."""
    return (text or "").lower().encode().translate(_SPLIT).split()


def _has_letter(text: str) -> bool:
    """Whether there is a letter; the pattern also takes signs such as ½ for one."""
    return any(any(map(str.isalpha, found[0])) for found in _LETTERS.finditer(text))


def vocabulary(path: str) -> list[str]:
    """Pieces of letters in a SentencePiece model, ``▁`` marking the start of a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == "▁" or (p.removeprefix("▁").isalpha()))


class PieceModel:
    """Piece probabilities of several languages over one vocabulary.

    A word's probability is the sum over all its segmentations into pieces of the product of
    their probabilities, found by a forward pass. Characters without a piece of their own
    cost ``unknown`` in every language.
    """

    unknown = 1e-7
    #: Letters of a word that are segmented together; longer words are scored in parts.
    part = 40

    def __init__(self, pieces: list[str], languages: list[str]) -> None:
        self.languages = languages
        # Every beginning of a piece is known too, with number -1, so that a search can stop early.
        self.number = {p[:k]: -1 for p in pieces for k in range(1, len(p))} | {p: k for k, p in enumerate(pieces)}
        self.chance = np.full((len(pieces) + 1, len(languages)), 1.0 / max(len(pieces), 1))
        self.chance[-1] = self.unknown

    def lattice(self, part: str) -> list[int]:
        """Edges over ``▁part``, ordered by where they begin.

        An edge is one number: its piece (0 for an unknown character, else the piece's place
        plus 1) times 4096, where it begins times 64, and where it ends.
        """
        marked, edges, number = f"▁{part}", [], self.number.get
        size = len(marked)
        for start in range(size):
            edges.append((number(marked[start], -1) + 1) << 12 | start << 6 | (start + 1))
            for stop in range(start + 2, size + 1):
                piece = number(marked[start:stop])
                if piece is None:
                    break
                if piece >= 0:
                    edges.append((piece + 1) << 12 | start << 6 | stop)
        return edges

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language; one forward pass over all their lattices."""
        parts = [(k, word[i : i + self.part]) for k, word in enumerate(words) for i in range(0, len(word), self.part)]
        total = np.zeros((len(words), len(self.languages)))
        if not parts:
            return total
        edges, sizes = [], []
        for _, part in parts:
            lattice = self.lattice(part)
            edges += lattice
            sizes.append(len(lattice))
        code = np.array(edges, np.int64)
        owner = np.repeat(np.arange(len(parts)), sizes)
        stops = (code & 63).astype(np.uint8)
        order = np.argsort(stops, kind="stable")  # within a stop, owners stay in order
        code, owner = code[order], owner[order]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(stops, minlength=self.part + 3))))
        reach = np.zeros((self.part + 2, len(parts), len(self.languages)))
        reach[0] = 1
        for stop in range(1, self.part + 2):
            low, high = bounds[stop], bounds[stop + 1]
            if low == high:
                break
            who = owner[low:high]
            begins = np.flatnonzero(np.diff(who, prepend=-1))
            reach[stop, who[begins]] = np.add.reduceat(reach[(code[low:high] >> 6) & 63, who] * self.chance[(code[low:high] >> 12) - 1], begins)
        final = reach[[len(part) + 1 for _, part in parts], np.arange(len(parts))]
        np.add.at(total, [k for k, _ in parts], np.log(np.maximum(final, 1e-300)))
        return total

    def learn(self, counts: list[dict[str, int]], passes: int = 3, smoothing: float = 0.1) -> PieceModel:
        """Estimate piece probabilities from word counts per language by expectation-maximisation."""
        for k, words in enumerate(counts):
            parts = ((word[at : at + self.part], n) for word, n in words.items() for at in range(0, len(word), self.part))
            known = [(n, len(part) + 2, [(e >> 6 & 63, e & 63, (e >> 12) - 1) for e in self.lattice(part)]) for part, n in parts]
            chance = self.chance[:, k].copy()
            for _ in range(passes):
                seen, price = np.full(len(chance), smoothing).tolist(), chance.tolist()
                for n, size, edges in known:
                    ahead, behind = [1.0] + [0.0] * (size - 1), [0.0] * (size - 1) + [1.0]
                    for a, b, p in edges:
                        ahead[b] += ahead[a] * price[p]
                    for a, b, p in reversed(edges):
                        behind[a] += behind[b] * price[p]
                    weight = n / max(ahead[-1], 1e-300)
                    for a, b, p in edges:
                        seen[p] += weight * ahead[a] * price[p] * behind[b]
                seen[-1] = 0
                chance = np.array(seen) / sum(seen)
                chance[-1] = self.unknown
            self.chance[:, k] = chance
        return self


class Scorer:
    """Scores texts with a :class:`PieceModel`, remembering the words it has seen."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.scores = np.zeros((1 << 12, len(self.model.languages)))

    def _learn(self, chunks: list[bytes]) -> None:
        """Score chunks of text: the sum of the words of letters in each."""
        found = [_LETTERS.findall(chunk.decode()) for chunk in chunks]
        number: dict[str, int] = {}
        words = [(k, number.setdefault(word, len(number))) for k, chunk in enumerate(found) for word in chunk]
        scores = np.zeros((len(chunks), self.scores.shape[1]))
        if words:
            who, which = np.array(words).T
            np.add.at(scores, who, self.model.word_scores(list(number))[which])
        low, high = len(self.place), len(self.place) + len(chunks)
        if high > len(self.scores):
            self.scores = np.concatenate((self.scores, np.zeros((high, self.scores.shape[1]))))
        self.scores[low:high] = scores
        self.place.update(zip(chunks, range(low, high)))

    def texts(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the likeliest language and its posterior probability; ``und`` and 0 without letters."""
        if len(self.place) > REMEMBERED:
            self._forget()
        split, new = [_chunks(text) for text in texts], set()
        for chunks in split:
            new.update(set(chunks).difference(self.place))
        missing = sorted(new)
        for k in range(0, len(missing), 5_000):
            self._learn(missing[k : k + 5_000])
        out = []
        for text, words in zip(texts, split):
            if not text or not self.model.languages or not _has_letter(text):
                out.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)
            best = int(total.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())))
        return out


def fit(docs: DataFrame, pieces: str, usable: Column | None = None, text: str = "text", lang: str = "lang", id_col: str = "doc_id", per_language: int = 400) -> PieceModel:
    """Learn piece probabilities from documents of known language.

    Learns from every word of about ``per_language`` documents of each language, chosen by a hash
    of their id; only the distinct words of these reach Spark's driver.
    ``usable`` limits the rows that may be learned from. Rows without a language or text
    teach nothing; without any, the model knows no language.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where((F.lit(True) if usable is None else usable) & F.col("lang").isNotNull())
    some = sampled(known, F.col("id"), F.col("lang"), per_language)
    # Plain explode would also have Spark split the texts that aren't sampled, to see which are empty.
    split = some.select("lang", F.explode_outer(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    rows = split.groupBy("lang", "word").agg(F.count("*").alias("n")).orderBy("lang", "word").collect()
    counts: dict[str, dict[str, int]] = {}
    for row in rows:
        counts.setdefault(row["lang"], {})[row["word"]] = row["n"]
    languages = sorted(counts)
    return PieceModel(vocabulary(pieces), languages).learn([counts[x] for x in languages])


def identify(docs: DataFrame, model: PieceModel, column: str, text: str = "text") -> DataFrame:
    """Add ``column``, a struct of ``lang`` (``und`` for texts without a letter) and ``score`` (0 to 1).

    Whole texts are scored. All rows and columns are kept.
    """
    import uuid

    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = held(name, lambda: Scorer(shared.value))
        for texts in batches:
            some = range(0, len(texts), TOGETHER)
            yield pd.DataFrame([row for k in some for row in scorer.texts(texts.iloc[k : k + TOGETHER].tolist())], columns=["lang", "score"])

    return docs.withColumn(column, best(F.col(text)))
