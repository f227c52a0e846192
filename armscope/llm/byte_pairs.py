"""Byte-level byte-pair encoding of texts with a public vocabulary, and its way back."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import fresh_name, held

#: Where a text may be split before merging: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space before anything but white space always begins a new piece, so texts are first cut there.
_GAP = re.compile(r" (?=\S)")
#: Cuts of text whose ids a worker remembers before it starts afresh.
REMEMBERED = 250_000
#: Texts that are encoded together.
TOGETHER = 500
#: Leaves of all segment trees that are worked on at once.
LEAVES = 1 << 19
#: Pieces of one size from which on they are merged side by side in numpy.
MANY = 16
_NONE = np.int64(1) << 62


class BytePairEncoder:
    """Ids of texts by the ranks of a vocabulary: a file of lines with a base64 token and its rank.

    Of all neighbouring tokens of a piece whose bytes together are a token, the pair with the
    lowest rank is merged, the leftmost of equals, until none is left. A segment tree over the
    byte positions of the piece holds the rank of the pair that begins at each of them, so the
    next pair stands at the root, and a merge changes three leaves and what lies above them.
    A merged token's rank is its id. Every single byte must be in the vocabulary.
    """

    def __init__(self, path: str, split: str = SPLIT) -> None:
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pieces = regex.compile(split)
        self.known: dict[str, bytes] = {}
        pairs = {}
        for token, rank in self.ranks.items():
            for k in range(1, len(token)):
                left, right = self.ranks.get(token[:k]), self.ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, ``_NONE`` where they don't merge or one is missing (-1)."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NONE)

    def _merge_alike(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Merge pieces of at most ``size`` bytes (a power of two), one pair of each at a time."""
        n, width = len(pieces), size + 2
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        # Column 0 and the columns behind a piece hold no token, so every position has neighbours.
        ids = np.full((n, width), -1, np.int64)
        inside = np.arange(width) <= lengths[:, None]
        inside[:, 0] = False
        ids[inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * size), _NONE, np.int64)
        ranks = self._ranks(ids[:, 1:-1], ids[:, 2:])
        # The position is part of the key, which makes the leftmost of equal ranks the least.
        tree[:, size:] = np.where(ranks < _NONE, ranks * size + np.arange(size), _NONE)
        for level in range(size.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a : 2 * a] = np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2])
        ids, after, before, tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.arange(n)
        while len(rows := rows[tree[rows * 2 * size + 1] < _NONE]):
            row, root = rows * width, tree[rows * 2 * size + 1]
            at = root % size + 1
            gone = after[row + at]
            then, first = after[row + gone], before[row + at]
            merged = root // size
            ids[row + at], ids[row + gone] = merged, -1
            after[row + at], before[row + np.minimum(then, width - 1)] = then, at
            following = np.where(then < width, ids[row + np.minimum(then, width - 1)], -1)
            leaf = rows * 2 * size + size - 1
            tree[leaf + gone] = _NONE
            for place, left, right in ((at, merged, following), (first, ids[row + first], merged)):
                ranks = self._ranks(left, right)
                real = place > 0
                tree[(leaf + place)[real]] = np.where(ranks < _NONE, ranks * size + place - 1, _NONE)[real]
            nodes = np.concatenate([gone, at, np.maximum(first, 1)]) + size - 1
            base = np.tile(rows * 2 * size, 3)
            while nodes[0] > 1:
                nodes >>= 1
                tree[base + nodes] = np.minimum(tree[base + 2 * nodes], tree[base + 2 * nodes + 1])
        left = ids.reshape(n, width)
        data, ends = left[left >= 0].astype("<i4").tobytes(), np.cumsum(4 * (left >= 0).sum(1)).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def _merge_one(self, piece: bytes) -> bytes:
        """Merge a single piece of any length, each merge in logarithmic time."""
        n, size = len(piece), 1 << (len(piece) - 1).bit_length()
        ids, pairs, none = self.bytes[np.frombuffer(piece, np.uint8)].tolist(), self.pairs, int(_NONE)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none] * (2 * size)

        def rank(at: int) -> int:
            found = pairs.get(ids[at] << 32 | ids[after[at]]) if after[at] < n else None
            return none if found is None else found * size + at

        for at in range(n):
            tree[size + at] = rank(at)
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (root := tree[1]) < none:
            merged, at = divmod(root, size)
            gone = after[at]
            ids[at], ids[gone], after[at] = merged, -1, after[gone]
            if after[at] < n:
                before[after[at]] = at
            for place in (gone, at, before[at]):
                if place < 0:
                    continue
                node = size + place
                tree[node] = none if place == gone else rank(place)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([i for i in ids if i >= 0], "<i4").tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids, as little-endian 32-bit numbers, of each piece that the split pattern leaves whole."""
        found = [b""] * len(pieces)
        sizes: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                found[k] = whole.to_bytes(4, "little")
            else:
                sizes.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
        for size, members in sizes.items():
            step = max(LEAVES // size, 1)
            for group in (members[k : k + step] for k in range(0, len(members), step)):
                chosen = [pieces[k] for k in group]
                ids = self._merge_alike(chosen, size) if len(group) >= MANY else map(self._merge_one, chosen)
                for k, one in zip(group, ids):
                    found[k] = one
        return found

    def _learn(self, cuts: set[str]) -> None:
        """Remember the ids of texts that are encoded on their own."""
        known = self.known
        # Most cuts are a word behind a space, which the pattern leaves whole.
        mixed = [cut for cut in cuts if not (cut[:1] == " " and cut[1:].isalpha())]
        split = [self.pieces.findall(cut) for cut in mixed]
        new = list(cuts.difference(mixed).union(*split).difference(known))
        known.update(zip(new, self.merge([piece.encode() for piece in new])))
        known.update((cut, b"".join([known[piece] for piece in pieces])) for cut, pieces in zip(mixed, split))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        # The space goes to the piece behind it, also in the memory, where first words have none.
        split = [_GAP.sub("\0 ", text).split("\0") if "\0" not in text else [text] for text in texts]
        new: set[str] = set()
        for cuts in split:
            new.update(cuts)
        self._learn(new.difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, cuts)), "<i4") for cuts in split]


def _tokens(path: str) -> np.ndarray:
    """The bytes of every token, by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    tokens = np.full(max(ranks) + 1, None, object)
    tokens[list(ranks)] = list(ranks.values())
    return tokens


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", name: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in a last column ``name`` (``array<int>``).

    Whole texts are encoded, without special tokens: their strings are ordinary text. NULL and
    empty texts have no ids; repeated rows are encoded like any other, and an empty table stays
    empty. ``decoded`` asks for one more column, with the bytes that the ids stand for. If ``docs``
    has a column of a new one's name, it stays and the new one's name ends in ``_``.
    ``vocabulary`` must be readable on every executor.
    """
    kinds = {"ids": "array<int>"} | ({"decoded": "binary"} if decoded else {})

    @F.arrow_udf(", ".join(f"{k} {v}" for k, v in kinds.items()))
    def encoded(texts: pa.Array) -> pa.Array:
        encoder, tokens = held(f"byte pairs {vocabulary}", lambda: (BytePairEncoder(vocabulary), _tokens(vocabulary)))
        found: list[np.ndarray] = []
        for k in range(0, len(texts), TOGETHER):
            found += encoder.encode([t or "" for t in texts.slice(k, TOGETHER).to_pylist()])
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        columns = [pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.array([], "<i4"))]
        if decoded:
            columns.append(pa.array([b"".join(tokens[ids].tolist()) for ids in found], pa.binary()))
        return pa.StructArray.from_arrays(columns, list(kinds))

    # Spark evaluates deterministic functions again for each use of their result.
    both = fresh_name(docs, "encoded")
    rows = docs.select("*", encoded.asNondeterministic()(text).alias(both))
    added = {"ids": fresh_name(docs, name)} | ({"decoded": fresh_name(docs, decoded)} if decoded else {})
    return rows.select(*(F.col(f"`{c}`") for c in docs.columns), *(F.col(both)[k].alias(v) for k, v in added.items()))


def decode_ids(rows: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``rows`` with the bytes of each list of token ids in a last column ``name`` (``binary``).

    NULL and empty lists give no bytes; an id that the vocabulary lacks is an error. Bytes are not
    always valid UTF-8, as a list may begin or end within a character. If ``rows`` has a column
    ``name``, it stays and the new one's name ends in ``_``.
    """

    @F.arrow_udf("binary")
    def decoded(lists: pa.Array) -> pa.Array:
        tokens = held(f"tokens by id {vocabulary}", lambda: _tokens(vocabulary))
        return pa.array([b"".join(tokens[one.values.to_numpy()].tolist()) if one.is_valid else b"" for one in lists], pa.binary())

    return rows.select("*", decoded(ids).alias(fresh_name(rows, name)))
