"""The corpus jobs and the whole preparation of a corpus, as run over stored tables, against plain restatements.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from armscope.llm import queries

ENGLISH = "the of and harbour lamp river stone quiet letter garden window market summer violin copper north paper candle bridge orchard".split()
GERMAN = "der die und hafen lampe fluss stein ruhig brief garten fenster markt sommer geige kupfer norden papier kerze brücke wiese".split()
PASSAGE = "seven grey herons counted every boat that left before the bells rang twice over town"
SHARED = "This very line stands in many documents"


def _prose(seed: int, words: list[str], n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + str(pick.randrange(100)) * (pick.random() < 0.2) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    found = {k: _prose(k, ENGLISH if k % 2 else GERMAN) for k in range(1, 41)}
    found |= {k: f"{found[k]}\n{SHARED}\nEnd {k}" for k in (1, 2, 3, 4)}
    found |= {5: f"{found[5]} {PASSAGE} {_prose(90, ENGLISH)}", 50: found[7], 51: found[7], 55: found[11].replace(" ", "  "), 52: None, 53: "", 54: " \n\t"}
    found[9] += " write to ann.lee@mail.example.org or +44 20 7946 0000, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256"
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    language = lambda k, text: None if not (text or "").strip() else "en" if k % 2 or k == 50 else "de"
    rows = [(k, t, language(k, t), "s", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{path}/documents.parquet")
    items = [("b2", PASSAGE), ("b1", "herons counted every boat that left before the bells rang"), ("b3", "nobody wrote these words"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines(spark, folder, texts):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(k)
    expected = {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or k == max(holders[key(x)])]
        expected[k] = (len(lines), len(lines) - len(kept), _sha("\n".join(kept)))
    assert {r[0]: tuple(r)[1:4] for r in queries.repeated_lines(spark, folder).collect()} == expected


def test_benchmark_passages(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.benchmark_passages(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for k, row in rows.items():
        hit = 15 if k == 5 else 0
        assert (row.n_words, row.n_hit, row.n_items) == (len((texts[k] or "").split()) if k != 9 else row.n_words, hit, 2 if hit else 0)
        assert row.contaminated == bool(hit) and row.items_sha256 == _sha("b1,b2" if hit else "")


def test_fingerprints_and_groups(spark, folder, texts):
    prints = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 2)
    found = {r[0]: tuple(r)[1:3] for r in queries.near_duplicates(spark, folder).collect()}
    assert found == {k: (f"{prints[k]:016x}", group[k]) for k in texts}
    assert Counter(group.values())[7] == 3


def test_fixed_personal_data(spark, folder, texts):
    rows = {r.doc_id: r for r in queries.personal_data(spark, folder).collect()}
    planted = [("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0000")]
    places = [f"{kind}:{texts[9].index(value)}:{texts[9].index(value) + len(value)}" for kind, value in planted]
    for k, row in rows.items():
        here = places if k == 9 else []
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(here) // 4] * 4
        assert row.base_sha256 == _sha(",".join(here)) and set(here) <= set(row.spans.split(","))


def test_whole_preparation(spark, folder, texts):
    from tokenizers import Tokenizer

    pieces = defaultdict(list)
    for row in corpus_pipeline.run(spark, folder).collect():
        pieces[row.doc_id].append(row)
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    back = {k: tokenizer.decode([i for r in sorted(rows, key=lambda r: r.piece) for i in r.ids][:-1]) for k, rows in pieces.items()}
    # Three documents of one and the same line: it stays in the last, and the two that are then empty are alike.
    assert back[51] == texts[51] and [back[k] for k in back.keys() & {7, 50}] == [""]
    assert len(back.keys() & {11, 55}) == 1
    assert back.keys() | {7, 50, 11, 55} == texts.keys() - {52, 53, 54}
    assert [k for k, text in back.items() if SHARED in text] == [4]
    assert "herons" not in back[5] and back[5].startswith(texts[5].split(" seven grey")[0])
    assert all(back[k] == texts[k] for k in back.keys() - {1, 2, 3, 5, 7, 50})
