"""SimHash groups against all pairs, in one cell and in many tiles."""

import random

import numpy as np
import pytest
import xxhash

from tidewater.llm import simhash
from tidewater.llm.components import connected_components
from tidewater.llm.simhash import close_pairs, fingerprint, group_documents, link_fingerprints, one_per_group


def plain_fingerprint(text, width=4):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, most=4):
    """Smallest position reachable from each position."""
    root = list(range(len(prints)))
    for _ in prints:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= most and root[j] > root[i]:
                    root[j], changed = root[i], True
        if not changed:
            return root
    return root


def flipped(rng, x, bits):
    for b in rng.sample(range(64), bits):
        x ^= 1 << b
    return x


def test_groups_match_all_pairs(documents):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "A", "a b c", "a  b\tC d", "é É x y z"]
    for _ in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        texts.append(" ".join(words))
        for _ in range(4):
            words = list(words)
            words[rng.randrange(150)] = "edited"
            texts.append(" ".join(words))
    texts += texts[10:14]
    rows = {r["doc_id"]: r for r in group_documents(documents(*enumerate(texts))).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == plain_groups(prints)
    kept = one_per_group(documents(*enumerate(texts), (10, texts[10])))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(plain_groups(prints)))


@pytest.mark.parametrize("tile", [4096, 7])
def test_chains_and_crowded_cells(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = random.Random(4)
    prints = [0, (1 << 64) - 1]
    for _ in range(6):
        prints.append(rng.getrandbits(64))
        for _ in range(25):
            prints.append(flipped(rng, prints[-1], rng.choice([1, 3, 4, 5])))
    prints = list(dict.fromkeys(prints))
    df = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fingerprint long").repartition(5)
    roots = {r["node"]: r["root"] for r in connected_components(link_fingerprints(df)).collect()}
    found = [roots.get(simhash._signed(p), simhash._signed(p)) for p in prints]
    expected = plain_groups(prints)
    assert all((found[i] == found[j]) == (expected[i] == expected[j]) for i in range(len(prints)) for j in range(i))


def test_a_cell_reports_no_more_links_than_needed():
    prints = np.array([1 << b for b in range(40)] + [0], np.uint64)
    table = np.bitwise_count(prints)[:, None].astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    assert len(close_pairs(np.zeros(41), prints[order], table[order], 4)) == 40


def test_empty_table_and_odd_rows(documents):
    assert group_documents(documents((1, "x")).where("false")).count() == 0
    odd = documents((None, "only one"), (7, "two of these here"), (7, "two of these here")).selectExpr("*", "1 as cell", "2 as root")
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in group_documents(odd).collect()) == \
        [("7", "7"), ("7", "7"), ("None", "None")]
    assert one_per_group(odd).count() == 2
    assert fingerprint(b"", 4) == 0


def test_texts_that_share_an_id_are_told_apart(documents):
    docs = documents((3, "one text of its own"), (3, "quite another set of words here"), (4, "one text of its own"),
                     (None, "one text of its own"))
    assert sorted((r["doc_id"], r["text"]) for r in one_per_group(docs).collect()) == \
        [(3, "one text of its own"), (3, "quite another set of words here")]
