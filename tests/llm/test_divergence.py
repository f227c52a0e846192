"""The comparison of sources against a plain restatement in whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from armscope.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_audit(rows, min_docs, top):
    counts, docs = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for text, lang, source in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or ""][source or ""].update(words)
        docs[lang or ""].update(set(words))
    result = []
    for lang, sources in counts.items():
        kept = [w for w, n in docs[lang].items() if n >= min_docs]

        def shares(found):
            size = sum(found[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (found[w] + 2) // size for w in kept}

        apart = lambda a, b: (a - b) ** 2 // (a + b)
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, found in sources.items():
            pairs = [(-sum(apart(p[s][w], p[o][w]) for w in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(p[s][w], q[w]), w.encode()) for w in kept if found[w] and p[s][w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(result)


def documents(spark, rows):
    # A column of another table's name must not disturb the counts.
    return spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, n int")


def test_against_plain_numbers(spark, monkeypatch):
    pick = random.Random(5)
    words = ["Straße", "É", "é", "lamp", "LAMP", "it's", "a1b", "river", " x", "stone", "中文"]
    rows = [(" ".join(pick.choice(words[: pick.randrange(2, 11)]) for _ in range(pick.randrange(40))), pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "é", None])) for _ in range(300)]
    rows += rows[:20] + [(None, "en", "s1"), ("", "en", "silent"), ("rare words only", "fr", "s1"), ("others", "fr", "s2"), ("lamp " * 20_000, "en", "s2")]
    monkeypatch.setattr(divergence, "PAIRS", 5)
    got = divergence.audit_sources(documents(spark, rows), min_docs=10, top=3)
    assert sorted(map(tuple, got.collect())) == plain_audit(rows, 10, 3)
    assert divergence.audit_sources(documents(spark, [])).count() == 0


def test_small_blocks_give_the_same_counts(spark):
    rows = [(f"lamp river{k % 3} stone", "en", f"s{k % 2}") for k in range(50)]
    runs = [divergence.term_runs(documents(spark, rows).coalesce(1), block=b) for b in (1, 10**6)]
    found = [sorted((r.term, sorted(zip(r.sources, r.counts))) for r in divergence.term_frequencies(x).collect()) for x in runs]
    assert found[0] == found[1]
    assert ("lamp", [("s0", 25), ("s1", 25)]) in found[0]


def test_shares_beyond_64_bits():
    n, size = 3 * 10**14, 7 * 10**14
    assert divergence.share(np.array([n]), np.array([size])).tolist() == [1 + 10**9 * (n + 2) // size]
