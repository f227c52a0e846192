"""Prefix trie of conversations: which ones begin alike, and how much text that repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import stored

#: Conversations of one shard: those whose ids give the same quotient.
SHARD = 1024
_NODES = "shard bigint, place int, last int, above int, node binary, depth int, n bigint, first bigint, chars bigint, ended array<bigint>"
_COUNTED = "node binary, depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, children bigint, leaves bigint, saved bigint"


@dataclass(frozen=True)
class Trie:
    """``nodes`` (see :func:`prefix_trie`) and ``ends``: ``node, shard, conv_ids`` of conversations that end there.

    The ids of a shard ascend, and all ids of a shard are below those of the next.
    """

    nodes: DataFrame
    ends: DataFrame


def _shard_trie(turns: pd.DataFrame) -> pd.DataFrame:
    """The trie of one shard, in depth-first order.

    The index has a bitset of conversations for every turn at every position. A node's members
    that are in the bitset of a following turn are a child's members. Only turns that some member
    has are looked up, so the work follows the number of nodes.
    """
    turns = turns.sort_values(["conv_id", "numbered", "turn", "digest"], na_position="first")
    shard = int(turns["shard"].iloc[0])
    ids = sorted(set(turns["conv_id"].tolist()))
    number = {c: k for k, c in enumerate(ids)}
    paths: list[list[tuple[bytes, int]]] = [[] for _ in ids]
    having: dict[tuple[int, bytes], int] = {}
    for conversation, digest, chars in zip(turns["conv_id"].tolist(), turns["digest"], turns["chars"].tolist()):
        if digest is not None:
            k = number[conversation]
            at = (len(paths[k]), digest)
            having[at] = having.get(at, 0) | 1 << k
            paths[k].append((digest, int(chars)))
    ending: dict[int, int] = {}
    for k, path in enumerate(paths):
        ending[len(path)] = ending.get(len(path), 0) | 1 << k

    rows = []
    waiting = [((1 << len(ids)) - 1, 0, b"", 0, -1)]
    while waiting:
        members, depth, node, chars, above = waiting.pop()
        place = len(rows)
        done = members & ending.get(depth, 0)
        rest, ended = members ^ done, []
        while done:
            ended.append(ids[(done & -done).bit_length() - 1])
            done &= done - 1
        rows.append([shard, place, place, above, node, depth, members.bit_count(), ids[(members & -members).bit_length() - 1], chars, ended or None])
        while rest:
            digest, length = paths[(rest & -rest).bit_length() - 1][depth]
            child = rest & having[depth, digest]
            rest ^= child
            waiting.append((child, depth + 1, hashlib.blake2b(node + digest, digest_size=16).digest(), length, place))
    for row in reversed(rows[1:]):
        rows[row[3]][2] = max(rows[row[3]][2], row[2])
    return pd.DataFrame(rows, columns=["shard", "place", "last", "above", "node", "depth", "n", "first", "chars", "ended"])


def _counted(nodes: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to the counts of its nodes.

    Every node of the whole trie belongs to one shard, that of its smallest member, and is
    counted there for all nodes above it. Those below a node follow it in depth-first order.
    """
    nodes = nodes.sort_values("place")
    owned = (nodes["first"] == nodes["conv_id"]).to_numpy()
    above, last, place = (nodes[c].to_numpy(np.int64) for c in ("above", "last", "place"))

    def below(own: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(own)])
        return sums[last + 1] - sums[place]

    conversation = nodes["conv_id"].to_numpy(np.int64)
    saved = (nodes["n_convs"].to_numpy(np.int64) - 1) * nodes["chars"].to_numpy(np.int64)
    out = nodes[["node", "depth", "conv_id", "n_convs"]].assign(
        parent_conv_id=pd.array(np.where(above < 0, 0, conversation[above]), "Int64"),
        children=np.bincount(above[owned & (above >= 0)], minlength=len(nodes)),
        leaves=below(owned & (nodes["going_on"] == 0).to_numpy()),
        saved=below(np.where(owned, saved, 0)),
    )
    out.loc[above < 0, "parent_conv_id"] = pd.NA
    return out[["node", "depth", "conv_id", "parent_conv_id", "n_convs", "children", "leaves", "saved"]]


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Trie:
    """One node for each distinct beginning of a conversation, from the empty one on.

    Turns are ordered by ``turn``, NULL first; turns of one number by a hash of role and text. NULL
    roles and texts are empty ones, and repeated rows are turns of their own. ``conversations`` may
    name, in a column ``conv``, conversations that have no turns. Rows without an id are left out, and an
    empty table has no nodes. Other columns are not read.

    Columns of ``nodes``: ``node`` (a key), ``depth``, ``conv_id`` (the smallest member), ``parent_conv_id``
    (that of the node above), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from here on) and
    ``saved_chars``: characters that needn't be read again if each node from here on is read once.

    Conversations are dealt to shards by id, so many that begin alike are spread like any others, and
    only one row per shard and node is shuffled after that. Texts don't leave the first pass.
    """
    content = F.concat_ws(":", F.char_length(F.coalesce(role, F.lit(""))).cast("string"), F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))
    rows = turns.select(
        F.col(conv).cast("bigint").alias("conv_id"),
        F.col(turn).isNotNull().alias("numbered"),
        F.coalesce(F.col(turn).cast("bigint"), F.lit(0)).alias("turn"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.coalesce(F.char_length(text), F.lit(0)).cast("bigint").alias("chars"),
    )
    if conversations is not None:
        nothing = [F.lit(value).cast(kind) for value, kind in ((False, "boolean"), (0, "bigint"), (None, "binary"), (0, "bigint"))]
        rows = rows.union(conversations.select(F.col(conv).cast("bigint"), *nothing))
    sharded = rows.where("conv_id IS NOT NULL").withColumn("shard", F.floor(F.col("conv_id") / SHARD))
    local = stored(sharded.groupBy("shard").applyInPandas(_shard_trie, _NODES), "trie")

    going_on = F.sum(F.col("n") - F.coalesce(F.array_size("ended"), F.lit(0)))
    whole = local.groupBy("node").agg(F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), going_on.alias("going_on"))
    counted = local.drop("ended", "n").join(whole, "node").groupBy("shard").applyInPandas(_counted, _COUNTED)
    nodes = counted.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")),
        F.sum("children").alias("n_children"),
        F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_chars"),
    )
    return Trie(nodes, local.where("ended IS NOT NULL").select("node", "shard", F.col("ended").alias("conv_ids")))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of conversations that end at each node: ``node, ends_sha256``.

    The lists of a node are hashed one after the other, so that no task holds all ids of a node.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for frame in frames:
            done = []
            for at, ids in zip(frame["node"], frame["conv_ids"]):
                listed = ",".join(map(str, ids.tolist())).encode()
                if running is not None and at == node:
                    running.update(b"," + listed)
                    continue
                if running is not None:
                    done.append((node, running.hexdigest()))
                node, running = at, hashlib.sha256(listed)
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if running is not None:
            yield pd.DataFrame([(node, running.hexdigest())], columns=["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "shard").mapInPandas(digest, "node binary, ends_sha256 string")
