"""Corpus operators against brute force on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from armscope.llm import components, decontaminate, language, licenses, lines, packing, pii, quality, rules, simhash, statistics, toxicity
from armscope.llm.fm_index import FMIndex

DOCS = "doc_id bigint, text string, lang string, source string, n_lines int"
WORDS = "the of and harbour lamp river stone quiet letter garden window market summer violin copper north paper candle bridge orchard".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("\n" if pick.random() < 0.05 else "") for _ in range(n))


def table(spark, texts):
    """Documents with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, "en", "s", 7) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    shared = "this line stands in many of the documents"
    long = prose(1, 30_000)
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "\n\n"), (5, shared), (6, f"{shared.upper()}\nown words here"), (7, f"  {shared}\t\n{shared}\nrest"),
        (8, long), (9, long), (9, long), (10, prose(2, 40)), (11, prose(2, 40) + " end"), (12, "É" * 25), (13, "é" * 25), (14, "É" * 25), (15, "É" * 25), (None, shared),
    ]


def test_repeated_lines(spark, odd_texts):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    held = defaultdict(list)
    for i, text in odd_texts:
        for k in {key(x) for x in (text or "").split("\n")}:
            if i is not None and len(k) >= 20:
                held[k].append(i)
    expected = []
    for i, text in odd_texts:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if i is None or len(set(held[key(x)])) < 3 or max(held[key(x)]) == i]
        expected.append((str(i), "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    got = lines.drop_repeated_lines(table(spark, odd_texts))
    assert got.columns == ["doc_id", "lang", "source", "n_lines", "n_dropped", "text"]
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in got.collect()) == sorted(expected)
    assert lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_near_duplicates_against_all_pairs(spark, odd_texts):
    rows = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(table(spark, odd_texts)).collect()}
    prints = {p for _, p, _ in rows}
    group = {p: {p} for p in prints}
    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    for i, p, component in rows:
        assert component == min(j for j, q, _ in rows if q in group[p] and j is not None), i
    assert {p for i, p, _ in rows if i in (1, 2, 3, 4)} == {0}
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    kept = [r.doc_id for r in simhash.keep_one(table(spark, odd_texts)).collect()]
    assert sorted(kept) == sorted({c for _, _, c in rows})
    twice = [(1, prose(1, 50)), (1, prose(1, 50)), (1, prose(2, 50)), (None, prose(3, 50)), (None, prose(3, 50)), (None, prose(4, 50))]
    kept = simhash.keep_one(table(spark, twice)).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted({(str(i), t) for i, t in twice})


@pytest.mark.parametrize("thresholds", [(0, 0, 0), (1, 0), (2,)])
def test_links_of_a_crowded_bucket(spark, thresholds):
    """More fingerprints around one value than a bucket compares pair by pair, and a far group."""
    pick = random.Random(5)
    base = pick.getrandbits(64)
    near = {base ^ (1 << a) ^ (1 << b) for a, b in ((pick.randrange(64), pick.randrange(64)) for _ in range(150))} | {base}
    far = {pick.getrandbits(64) for _ in range(60)}
    prints = np.array(sorted(near | far), np.uint64)
    bits = np.array_split(np.arange(64), len(thresholds))
    parts = [simhash.Part(tuple(map(int, b)), t) for b, t in zip(bits, thresholds)]
    frame = spark.createDataFrame([(k, int(p)) for k, p in enumerate(prints.view(np.int64))], "first bigint, print bigint")
    label = {r.node: r.component for r in components.connected_components(simhash.find_links(frame, parts)).collect()}
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if np.bitwise_count(prints[a] ^ prints[b]) <= 2 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [label.get(k, k) for k in range(len(prints))] == group


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 100), (7, None)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100}


def test_fm_index_finds_every_place():
    pick = np.random.default_rng(3)
    text = pick.integers(0, 5, 3000)
    text[500:700] = text[1500:1700]
    text[-1] = 0
    index = FMIndex(text)
    for size in (1, 2, 5, 9):
        patterns = np.unique(np.array([text[k : k + size] for k in pick.integers(0, 2900, 50)]), axis=0)
        patterns = patterns[(patterns > 0).all(axis=1)]
        for pattern, low, high in zip(patterns, *index.search(patterns)):
            expected = [k for k in range(len(text) - size + 1) if (text[k : k + size] == pattern).all()]
            assert sorted(index.locate(np.arange(low, high))) == expected


def test_benchmark_passages(spark, odd_texts, monkeypatch):
    items = [("a", prose(2, 25)), ("b", "quiet garden"), ("c", None), ("d", "..."), ("b", prose(1, 12)), (None, "copper violin lamp")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[k : k + 10])].add(item or "")

    def brute(text):
        words = split(text)
        hit, found = [False] * len(words), set()
        for size in {len(p) for p in phrases}:
            for k in range(len(words) - size + 1):
                if owners := phrases.get(tuple(words[k : k + size])):
                    hit[k : k + size] = [True] * size
                    found |= owners
        return len(words), sum(hit), sorted(found)

    expected = sorted((str(i), *brute(t)) for i, t in odd_texts)
    for chars in (decontaminate.BLOCK_CHARS, 60):  # one block of phrases, and several
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        got = decontaminate.find_passages(table(spark, odd_texts), benchmark, "found").select("doc_id", "found.*").collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.items) for r in got) == expected
    cleaned = {r.doc_id: r.text for r in decontaminate.cut_passages(table(spark, [(1, f"Éa! {items[0][1]}. tail"), (2, "clean text"), (3, None)]), benchmark.where("item_id = 'a'")).collect()}
    assert cleaned == {1: "Éa! . tail", 2: "clean text", 3: None}
    assert decontaminate.find_passages(table(spark, odd_texts), benchmark.limit(0), "found").where("found.n_hit > 0").count() == 0


def test_packing_is_an_exact_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    texts = [(i, t) for i, t in odd_texts if i not in (None, 9)] + [(100 + k, prose(k, 300 + 37 * k)) for k in range(40)] + [(99, "a  b \n c\t d' it's 12,5 <|endoftext|>\n\n x "), (98, "one <|endoftext|> two<|endoftext|>three <|endoftext|>")]
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(table(spark, texts), path, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in texts:
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = [n for r in pieces for n in r.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces[:-1])]
        assert all(r.length == 512 for r in pieces[1:])
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces[:-1])]
        assert sum(r.length for r in pieces) <= 512
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // 512) + 2
    assert packing.pack_documents(table(spark, []), path).count() == 0


def test_token_ids_are_those_of_the_vocabularys_own_library():
    from tokenizers import Tokenizer

    pick = random.Random(5)
    texts = ["".join(pick.choice("abt  \n\t'sre1½é中\x1c\x85😀.,\0") for _ in range(pick.randrange(60))) for _ in range(2000)]
    texts += ["x" * 200_000, " " * 200_000 + "x", "ab " + "中" * 3000, "", "one <|endoftext|>two"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = f"{os.environ['TOKENIZER_DIR']}/{name}"
        counter = packing.TokenCounter(path)
        assert (counter.ranked is not None) == name.startswith("byte")
        library = Tokenizer.from_file(path)
        assert all(counter.encode(t) == np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts)


def test_fillings_reach_the_optimum():
    # 6 + 4 and 5 + 3 + 2 fill 10 exactly; best fit alone would join 5 with 4.
    assert sum(f.times for f in packing.plan_fillings({6: 3, 4: 3, 5: 2, 3: 2, 2: 2}, 10)) == 5
    assert packing.plan_fillings({}, 10) == []


def test_languages(spark):
    # Sentences made up for the test.
    speech = {"en": "the house stands near the old river and the children play there", "de": "das haus steht nahe dem alten fluss und die kinder spielen dort", "fr": "la maison est pres de la vieille riviere et les enfants y jouent"}
    docs = table(spark, [(k, None) for k in range(3)]).select("doc_id")
    known = spark.createDataFrame([(k, text, lang) for k, (lang, text) in enumerate(speech.items())] + [(8, None, "en"), (9, "nothing", None)], "doc_id bigint, text string, lang string")
    model = language.fit(known, os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    assert docs.count() == 3 and model.languages == ["de", "en", "fr"]
    texts = [(1, "The children stand."), (2, "DIE KINDER STEHEN"), (3, "les enfants"), (4, "12 345 !"), (5, None), (6, ""), (7, "x" * 5000)]
    found = {r.doc_id: r.found for r in language.identify(table(spark, texts), model, "found").collect()}
    assert [found[k].lang for k in range(1, 7)] == ["en", "de", "fr", "und", "und", "und"]
    assert all(0 <= f.score <= 1 for f in found.values())


def test_word_probability_sums_all_segmentations():
    model = language.PieceModel(["▁", "▁a", "a", "b", "ab", "▁ab"], ["x"])
    model.chance[:-1, 0] = [0.1, 0.2, 0.3, 0.05, 0.15, 0.2]
    expected = 0.1 * 0.3 * 0.05 + 0.2 * 0.05 + 0.1 * 0.15 + 0.2
    assert np.isclose(model.word_scores(["ab"])[0, 0], np.log(expected))


def test_counts_against_brute_force():
    for text in (None, "", "\n", "a b a b a b", "x\nx\n\nx y z", prose(3, 500), "A# !! 12\t12"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + s for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for s in range(3)}
        full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(repeated))
        assert statistics.document_counts(text)[:5] == expected


@pytest.fixture(scope="module")
def judged(spark):
    """Prose against shouted and repeated junk, every third label held out."""
    texts = [(k, prose(k, 80 + k)) for k in range(120)] + [(200 + k, f"{prose(k, 3).upper()}!! ### " * 30) for k in range(60)]
    labels = spark.createDataFrame([(i, int(i < 200), int(i >= 200)) for i, _ in texts if i % 3] + [(None, 1, 0), (1, None, None)], "doc_id bigint, quality int, toxic int")
    return table(spark, texts + [(500, None), (501, "")]), labels


def test_quality_scores_on_held_out_rows(spark, judged):
    docs, labels = judged
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, quality.fit(docs, labels), "score").collect()}
    assert min(scores[k] for k in range(0, 120, 3)) > max(scores[k] for k in range(201, 260, 3))
    assert all(0 <= s <= 1 for s in scores.values())
    quality.score_quality(docs, quality.fit(docs, labels.limit(0)), "score").collect()


def test_rules_on_held_out_rows(judged):
    docs, labels = judged
    got = {r.doc_id: r.judged for r in rules.apply_rules(docs, rules.fit(docs, labels), "judged", most_repeated=100).collect()}
    assert all(got[k].kept for k in range(0, 120, 3)) and not any(got[k].kept for k in range(201, 260, 3))
    assert got[500].base_failed and not got[501].kept


def test_scores_do_not_depend_on_how_many_labels_are_learned_from(spark):
    docs = table(spark, [(k, prose(k, 60 + k % 50)) for k in range(700)])
    labels = spark.createDataFrame([(k, int(k % 7 > 0)) for k in range(700)], "doc_id bigint, quality int")
    for score in (
        lambda limit: quality.score_quality(docs, quality.fit(docs, labels, limit=limit), "score").agg({"score": "avg"}),
        lambda limit: rules.apply_rules(docs, rules.fit(docs, labels, limit=limit), "judged").agg({"judged.score": "avg"}),
    ):
        few, all_labels = (score(limit).first()[0] for limit in (100, 10_000))
        assert abs(few - all_labels) < 0.1


def test_trees_fall_with_constrained_features():
    pick = np.random.default_rng(1)
    x = pick.normal(size=(2000, 2))
    y = (np.sin(3 * x[:, 0]) + x[:, 1] + pick.normal(size=2000) > 0).astype(int)
    trees = rules.grow(x, y, falling=(0,))
    grid = np.linspace(-3, 3, 200)
    for other in (-1.0, 0.0, 1.0):
        assert (np.diff(trees.score(np.column_stack((grid, np.full(200, other))))) <= 1e-12).all()


def test_disguised_words_are_restored_and_scored(spark):
    # Insults and disguises are made up for the test.
    insults = ("stupid", "clown", "stupid clown")
    texts = [(k, prose(k, 60) + (f" you {insults[k // 4 % 3]} " if k % 4 == 0 else "")) for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id bigint, toxic int")
    model = toxicity.fit(table(spark, texts), labels)
    for disguise in ("stupid", "STUPID!!", "$tup1d", "stuuuupid", "st*up*id"):
        assert model.spelling.words(disguise) == "stupid", disguise
    new = [(1, "quiet s t u p i d river"), (2, "$tup1d cl0wn"), (3, prose(900, 80)), (4, None), (5, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, new), model, "score").collect()}
    assert min(scores[1], scores[2]) >= 0.3 > max(scores[3], scores[4], scores[5])


def test_spaces_signs_and_doubled_letters_in_disguised_words(spark):
    # Insults and disguises are made up for the test.
    insults = ("stupid", "moron", "clown", "ass", "shit")
    texts = [(k, prose(k, 60) + " as a bass in the grass you are a pit " + (f" you {insults[k // 4 % 5]} " if k % 4 == 0 else "")) for k in range(400)]
    model = toxicity.fit(table(spark, texts), spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int"))
    for disguise, word in {"stuupid": "stupid", "a$$": "ass", "5h17": "shit", "$hit": "shit", "(clown)": "clown", "stuupid!!": "stupid", "bass": "bass", "grass": "grass", "455": "455", "$100": "100"}.items():
        assert model.spelling.words(disguise) == word, disguise
    for disguise, words in {"you are a m o r o n": "a moron", "$ t u p i d": "stupid", "s t u p i d c l o w n": "stupid clown", "b a s s": "bass", "g r a s s": "grass", "1 2 3 4": ""}.items():
        assert " ".join(model.spelling.spaced_words(disguise)) == words, disguise
    new = [(1, "you are a m o r o n"), (2, "s t u p i d c l o w n"), (3, "quiet a$$ river"), (4, "b a s s in the grass"), (5, "455 $100 1 2 3 4")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, new), model, "score").collect()}
    assert min(scores[1], scores[2], scores[3]) >= 0.3 > max(scores[4], scores[5])


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    text = "mail jo.doe@mail.example.com or +1 (555) 010-9999, 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, id 4111111111111112, @a.b c@d"
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    found = pii.fixed_spans(text)
    for kind, pattern in patterns.items():
        assert [(a, b) for k, a, b in found if pii.KINDS[k] == kind] == [m.span() for m in re.finditer(pattern, text)]
    assert [text[a:b] for k, a, b in found if k in (1, 2)] == ["10.0.0.255", "4111 1111 1111 1111"]
    entities = ("jo{}.doe@mail.example.com", "10.0.{}.7", "4111 1111 1111 1111", "+1 (555) 010-99{:02}")
    docs = table(spark, [(k, f"{prose(k, 20)} {entities[k % 4].format(k)} {prose(k + 1, 20)}") for k in range(80)])
    weights = pii.fit(docs)
    new = "write to ann.lee (at) post dot example dot org today"
    got = {r.doc_id: r.found for r in pii.find_personal_data(table(spark, [(1, new), (2, prose(5, 400)), (3, None), (4, text)]), weights, "found").collect()}
    assert [(s.kind, new[s.start : s.stop]) for s in got[1].spans] == [("email", "ann.lee (at) post dot example dot org")]
    assert got[2].spans == got[3].spans == [] and set(got[4].fixed) <= set(got[4].spans)


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("LICENSE", "Released under the MIT License."), ("a.py", "x = 1"), ("lib/b.py", None), ("lib/vendor/COPYING.txt", "intro\nLicensed under the Apache License, Version 2.0."),
        ("lib/vendor/deep/er/c.py", "y"), ("lib/vendor/own.py", "# This work is licensed under the GNU General Public License, version 3.\ncode"), (None, "Released under the MIT License."), ("lib/b.py", None),
    ]
    got = Counter((r.path, r.license, r.source) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect())
    assert got == Counter(
        [("LICENSE", "MIT", "notice"), ("a.py", "MIT", "directory"), ("lib/b.py", "MIT", "directory"), ("lib/b.py", "MIT", "directory"), ("lib/vendor/COPYING.txt", "Apache-2.0", "notice"),
         ("lib/vendor/deep/er/c.py", "Apache-2.0", "directory"), ("lib/vendor/own.py", "GPL-3.0", "notice"), (None, None, None)]
    )


def test_wrapped_headers_and_whole_licence_files(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    apache = """ * Copyright 2020 A. Writer
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at"""
    texts = dict(licenses.licence_texts())
    body = texts["GPL-3.0"]
    files = [
        ("a/gpl.py", f"import os\n{gpl}\nprint(1)"), ("a/narrow.bat", "\n".join(f"REM {w}" for w in gpl.replace("#", "").split())), ("a/old.py", gpl.replace("version 3", "version 2")),
        ("a/apache.c", f"/*\n{apache}\n */\nint main;"), ("a/inside.txt", f"{prose(3, 200)} Released under the\nMIT License. {prose(4, 200)}"), ("a/plain.txt", prose(5, 500)),
        # Without its title and the header it recommends, only the whole text tells the licence.
        ("b/COPYING", body[body.index("Preamble") : body.index("END OF TERMS")]), ("b/c/x.py", "x"), *((f"{name}/LICENSE", text) for name, text in texts.items()),
    ]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    expected = {"a/gpl.py": "GPL-3.0", "a/narrow.bat": "GPL-3.0", "a/old.py": "GPL-2.0", "a/apache.c": "Apache-2.0", "a/inside.txt": "MIT", "a/plain.txt": None, "b/COPYING": "GPL-3.0", "b/c/x.py": "GPL-3.0"}
    assert got == expected | {f"{name}/LICENSE": name for name in texts}


def test_disguised_words_beside_punctuation_and_in_any_spacing(spark):
    # Insults and disguises are made up for the test.
    insults = ("stupid", "moron", "clown")
    texts = [(k, prose(k, 60) + " as so up in it is to be " + (f" you {insults[k // 4 % 3]} " if k % 4 == 0 else "")) for k in range(400)]
    model = toxicity.fit(table(spark, texts), spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id bigint, toxic int"))
    far = "x" * 50 + "," + "river-" * 2000
    for chunk in ("stupid,stop", "you/stupid", "river...$tup1d!", f"{far}stupid", "st*up*id,river"):
        assert "stupid" in model.spelling.words(chunk).split(), chunk
    for text in ("st up id", "s  t  u  p  i  d", "s\nt\nu\np\ni\nd", "is it st up id to be"):
        assert "stupid" in model.spelling.spaced_words(text), text
    assert not set(model.spelling.spaced_words("as so up in it is to be " * 50)) & set(insults)
    new = [(1, "quiet river,stupid/lamp"), (2, "mo ro n in the garden"), (3, "as so up in it, is to be/river")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, new), model, "score").collect()}
    assert min(scores[1], scores[2]) >= 0.3 > scores[3]


def test_long_names_are_covered_whole(spark):
    # Addresses are made up for the test.
    docs = table(spark, [(k, f"{prose(k, 20)} jo{k}.doe@mail.example.com {prose(k + 1, 20)}") for k in range(80)])
    name = "abcdefghij" * 6
    weights = pii.fit(docs)
    text = f"{prose(1, 200)} write to {name} (at) post dot example dot org today {prose(2, 200)}"
    found = pii.find_more(text, [], weights)
    assert [text[a:b] for _, a, b in found] == [f"{name} (at) post dot example dot org"]
    for long in ("7" * 100_000, "1,a " * 2_000):
        spans = [(a, b) for _, a, b in pii.find_more(long, [], weights)]
        assert all(before[1] <= after[0] for before, after in zip(spans, spans[1:]))
