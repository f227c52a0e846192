"""SimHash near-duplicates: fingerprints, a generalised pigeonhole search, and groups of linked documents."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.components import connected_components
from armscope.llm.tables import fresh_name, stored

BITS = 64
#: Fingerprints compared pairwise in one bucket; fuller buckets are linked through common neighbours.
BUCKET = 32
#: Fingerprints that the bit correlations and candidate counts are estimated from.
SAMPLE = 2000
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are separated by ASCII white space, A-Z count as a-z. A text with fewer words
    than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(starts, stops)), np.uint64, len(stops))
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), _BLOCK):
        ones += np.unpackbits(hashes[k : k + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, column: str, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add the fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(column, prints(F.col(text)))


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint, and how many of them a probe may change."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    @property
    def changes(self) -> list[int]:
        """Every mask of at most ``threshold`` bits of this part, the empty one first."""
        return [sum(1 << b for b in chosen) for n in range(self.threshold + 1) for chosen in combinations(self.bits, n)]


def group_bits(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into ``parts`` groups of nearly equal size that keep correlated bits together."""
    table = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    table -= table.mean(axis=0) if len(table) else 0
    scale = np.sqrt((table**2).sum(axis=0)) + 1e-9
    alike = np.abs(table.T @ table) / np.outer(scale, scale)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def plan_probes(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """Choose parts and their thresholds so that the search is complete and cheap.

    If the thresholds of ``m`` parts sum to ``distance - m + 1``, any two fingerprints within
    ``distance`` agree on some part within its threshold (a threshold of -1 leaves a part
    out). For each ``m`` a dynamic program over the parts spreads that sum so that probes
    plus expected candidates per fingerprint are fewest; candidates are estimated from the
    distances within ``sample``, scaled to ``rows``.
    """
    pairs = np.bitwise_xor.outer(sample, sample)[np.triu_indices(len(sample), 1)] if len(sample) > 1 else np.zeros(0, np.uint64)
    best: tuple[float, list[Part]] | None = None
    for m in range(1, distance + 2):
        groups = group_bits(sample, m)
        # plans[s]: cheapest way to give the parts so far thresholds that sum to s.
        plans: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in groups:
            apart = np.bitwise_count(pairs & np.uint64(sum(1 << b for b in bits)))
            cost = {-1: 0.0}
            for t in range(distance + 1):
                probes = sum(comb(len(bits), n) for n in range(t + 1))
                chance = max(float((apart <= t).mean()) if len(apart) else 0.0, probes / 2.0 ** len(bits))
                cost[t] = probes + rows * chance
            longer: dict[int, tuple[float, list[Part]]] = {}
            for total, (spent, chosen) in plans.items():
                for t, price in cost.items():
                    option = (spent + price, [*chosen, Part(bits, t)])
                    if total + t not in longer or option[0] < longer[total + t][0]:
                        longer[total + t] = option
            plans = longer
        option = plans[distance - m + 1]
        if best is None or option[0] < best[0]:
            best = option
    return [p for p in best[1] if p.threshold >= 0]


def _signed(n: int) -> Column:
    return F.lit(n - (1 << BITS) if n >> (BITS - 1) else n).cast("bigint")


def _masks(numbers: list[int]) -> Column:
    return F.array(*map(_signed, numbers))


def find_links(prints: DataFrame, parts: list[Part], distance: int = 2) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``distance`` (1 or 2) bits.

    ``prints`` has one row per fingerprint: ``print`` and an id ``first``. Returns pairs of
    ids ``a``, ``b`` whose connected components are those of all such pairs.

    Each fingerprint probes its buckets. A bucket of up to :data:`BUCKET` members is
    compared pair by pair. The members of a fuller one meet again under every value that is
    at most one bit away from them: two fingerprints within two bits share such a value,
    and at most 65 fingerprints lie around a value, so no group grows with the data.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")

    def probes(k: int, part: Part) -> Column:
        own = F.col("print").bitwiseAND(_signed(part.mask))
        return F.transform(_masks(part.changes), lambda change: F.struct(F.lit(k).alias("part"), own.bitwiseXOR(change).alias("value"), (change == 0).alias("own")))

    probed = prints.select("first", "print", F.inline(F.concat(*(probes(k, part) for k, part in enumerate(parts)))))
    buckets = stored(
        probed.groupBy("part", "value").agg(F.count("*").alias("members"), F.max("own").alias("owned")).where("members > 1 AND owned").drop("owned"),
        "buckets",
    )
    around = F.transform(_masks([0, *(1 << b for b in range(BITS))]), lambda bit: F.struct(F.lit(-1).alias("part"), F.col("print").bitwiseXOR(bit).alias("value")))
    places = F.when(F.col("members") <= BUCKET, F.array(F.struct("part", "value"))).otherwise(around)
    groups = (
        probed.join(buckets, ["part", "value"])
        .select("first", "print", F.inline(places).alias("at_part", "at_value"))
        .groupBy("at_part", "at_value")
        .agg(F.sort_array(F.collect_set(F.struct("first", "print"))).alias("near"))
        .where(F.size("near") > 1)
    )
    pair = lambda x, y: F.struct(x["first"].alias("a"), y["first"].alias("b"))
    close = lambda x, y: (x["first"] < y["first"]) & (F.bit_count(x["print"].bitwiseXOR(y["print"])) <= distance)
    checked = F.flatten(F.transform("near", lambda y: F.transform(F.filter("near", lambda x: close(x, y)), lambda x: pair(x, y))))
    # Around one value all are within two bits of each other, so links to the first suffice.
    star = F.transform("near", lambda y: pair(F.col("near")[0], y))
    return groups.select(F.inline(F.when((F.col("at_part") == -1) & F.lit(distance == 2), star).otherwise(checked))).where("a <> b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (signed 64-bit number)
    and ``component_id``, the smallest id reachable over links between fingerprints that
    differ in at most ``distance`` bits. NULL, empty and blank texts have fingerprint 0 and
    are linked like any other; repeated rows get the same result. A row without an id keeps
    its text's group. Extra columns are ignored; an empty table gives no rows.

    Exact copies collapse to one row per fingerprint before the search, so a text that fills
    a third of the table costs one row there.
    """
    marked = stored(with_fingerprint(docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text")), "print", "text", shingle).select("doc_id", "print"), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "prints")
    known = prints.where("first IS NOT NULL")
    rows = known.count()
    share = F.pmod(F.xxhash64("print", F.lit("sample")), F.lit(max(rows, 1))) < SAMPLE
    sample = np.array([r[0] for r in known.where(share).select("print").limit(2 * SAMPLE).collect()], np.int64).view(np.uint64)
    groups = connected_components(find_links(known, plan_probes(sample, rows, distance), distance))
    labelled = stored(
        prints.join(groups, prints["first"] == groups["node"], "left").select(F.col("print").alias("of"), F.coalesce("component", "first").alias("component_id")),
        "groups",
    )
    return marked.join(labelled, marked["print"] == labelled["of"]).select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id, if any has one.

    All columns are kept. Rows are told apart by a stored number, not by their id: of rows
    that repeat an id one stays at most, and rows without an id are grouped like any other.
    """
    key = fresh_name(docs, "row_number")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    found = near_duplicates(rows, key, text, shingle, distance)
    ids = rows.select(F.col(key).alias("row"), F.col(id_col).alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
    kept = found.join(ids, found["doc_id"] == ids["row"]).groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias("kept_row"))
    return rows.join(kept, rows[key] == kept["kept_row"], "left_semi").select(docs.columns)
