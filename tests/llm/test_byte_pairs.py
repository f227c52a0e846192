"""Byte-pair encoding against the public library that defines it, and back to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from armscope.llm.byte_pairs import MANY, SPLIT, BytePairEncoder, decode_ids, encode_texts


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BytePairEncoder(vocabulary)


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})


def test_random_texts(encoder, library):
    pick = random.Random(7)
    texts = ["".join(pick.choice("abt  \n\t'sre1½é中\x1c\x85😀.,\0") for _ in range(pick.randrange(50))) for _ in range(5000)]
    assert [ids.tolist() for ids in encoder.encode(texts)] == [library.encode_ordinary(t) for t in texts]


def test_long_pieces_alone_and_side_by_side(encoder, library):
    pick = random.Random(8)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randrange(100, 2000))) for _ in range(2 * MANY)]
    words += ["a" * 30_000, "ab" * 999, "中文" * 5000]
    expected = [library.encode_ordinary(w) for w in words]
    assert [ids.tolist() for ids in encoder.encode(words)] == expected
    alone = [[int.from_bytes(ids[k : k + 4], "little") for k in range(0, len(ids), 4)] for ids in (encoder.merge([w.encode()])[0] for w in words)]
    assert alone == expected


def test_tables(spark, vocabulary, library):
    texts = [None, "", "It's  here.\n\n Really", "It's  here.\n\n Really", "<|endoftext|>", "x" * 5000]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id int, text string, ids int")
    rows = encode_texts(docs, vocabulary, decoded="back")
    assert rows.columns == ["doc_id", "text", "ids", "ids_", "back"]
    for row in decode_ids(rows, vocabulary, "ids_", "back").collect():
        assert row["ids_"] == library.encode_ordinary(row["text"] or "")
        assert row["back"] == row["back_"] == (row["text"] or "").encode()
        assert row["ids"] == 7
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
    lists = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [bytes(r["decoded"]) for r in decode_ids(lists, vocabulary).collect()] == [b"", b""]
