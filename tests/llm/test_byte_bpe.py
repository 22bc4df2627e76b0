"""Encoding against the reference tokenizer library, round trips, and the perfect hash."""

import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.byte_bpe import (PATTERN, Encoder, PerfectHash, decode_ids, encode_texts, encoding_digests, read_ranks,
                                    vocabulary_path)
from tidewater.llm.token_rollup import token_counter

RANKS = read_ranks(vocabulary_path())
ENCODER = Encoder(RANKS)
KNOWN = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})


def test_perfect_hash_is_minimal_and_exact():
    table = PerfectHash(RANKS)
    assert None not in table.keys and len(table.keys) == len(RANKS)
    assert all(table.get(token) == rank for token, rank in RANKS.items())
    assert table.get(b"not a token of this vocabulary") is None
    assert PerfectHash({}).get(b"x") is None


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=80))
def test_same_ids_as_the_tokenizer_library(text):
    ids = ENCODER.encode(text)
    assert ids == KNOWN.encode_ordinary(text)
    assert ENCODER.decode(ids) == text.encode()


@pytest.mark.parametrize("text", ["a" * 3000, " " * 500 + "x", "\n\n \t x", "don't WE'LL 've", "ééê" * 300, "<|endoftext|>",
                                  "日本語のテキスト 🙂🙂", " a\x85b\x1c c", "0123456789" * 50])
def test_odd_texts(text):
    assert ENCODER.encode(text) == KNOWN.encode_ordinary(text)


def test_jobs(spark, documents):
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices("abcdeé \n'st", k=200)) for _ in range(30))]
    docs = documents(*enumerate(texts), (None, "x"), (3, texts[3])).selectExpr("*", "1 as ids", "2 as n_tokens")
    rows = encoding_digests(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "x" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        ids = KNOWN.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    back = decode_ids(encode_texts(docs)).where("doc_id = 5").first()
    assert bytes(back["content"]) == texts[5].encode()
    assert docs.select(token_counter(spark)("text").alias("n")).agg({"n": "sum"}).first()[0] == sum(r["n_tokens"] for r in rows)
    assert encoding_digests(docs.where("false")).count() == 0
