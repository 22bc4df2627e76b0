"""Sketch likeness against exact set counts, and the edited versions against plain slicing."""

import hashlib
import random
from collections import Counter

import numpy as np

from tidewater.llm.sketches import Digests, compare_with_next, likeness, passages


def exact_likeness(a, b):
    x, y = Counter(passages(a.encode())), Counter(passages(b.encode()))
    total = x.total() + y.total()
    return 2 * (x & y).total() / total if total else 1.0


def sentences(rng, n):
    return "".join(f"w{rng.randrange(300)} b{rng.randrange(3)}{rng.choice(['. ', chr(10)])}" for _ in range(n))


def test_likeness_is_exact_at_any_size():
    rng = random.Random(1)
    a = ["", "", "x"] + [sentences(rng, rng.choice([1, 10, 100, 2000])) for _ in range(30)]
    b = ["", "x", "x"] + [rng.choice([t, t[len(t) // 3:] + "new. ", sentences(rng, 50)]) for t in a[3:]]
    got = likeness(Digests([t.encode() for t in a]), Digests([t.encode() for t in b]))
    assert np.allclose(got, [exact_likeness(x, y) for x, y in zip(a, b)])


def test_long_passages_are_cut_alike():
    words = [f"word{i}" for i in range(400)]
    x, y = passages(" ".join(words).encode()), passages(" ".join(["new", *words]).encode())
    assert len(x) > 20 and len(set(x) & set(y)) >= len(x) - 1


def test_every_document_is_compared_with_the_next(documents):
    rng = random.Random(2)
    texts = {i * 7: sentences(rng, rng.randrange(40)) + "é🙂" * rng.randrange(4) for i in range(200)}
    texts[7], texts[14] = None, texts[21]
    order = sorted(texts)
    rows = {r["doc_id"]: r for r in compare_with_next(documents(*texts.items()).selectExpr("*", "1 as part", "2 as place")).collect()}
    assert sorted(rows) == order
    for i, after in zip(order, order[1:] + order[:1]):
        text, following, r = texts[i] or "", texts[after] or "", rows[i]
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert abs(r["near_edited"] - exact_likeness(text, edited)) < 1e-9
        assert abs(r["near_next"] - exact_likeness(text, following)) < 1e-9
    assert rows[14]["fingerprint"] == rows[21]["fingerprint"] != rows[28]["fingerprint"]


def test_one_row_null_ids_and_an_empty_table(documents):
    one = compare_with_next(documents((5, "only. one"))).collect()
    assert one[0]["near_next"] == 1.0 and one[0]["n_chars"] == 9
    assert compare_with_next(documents((None, "a"), (None, "b"), (3, "c"), (3, "c"))).count() == 4
    assert compare_with_next(documents((1, "x")).where("false")).count() == 0
