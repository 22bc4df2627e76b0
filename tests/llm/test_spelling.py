"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from tidewater.llm import spelling
from tidewater.llm.spelling import corpus_words, group_variants, one_edit


def edits(word, letters):
    """Every string that is one inserted, deleted or replaced letter away."""
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    out |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    return (out | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}) - {word}


def plain_groups(words):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 6 and n >= 5}
    letters = set("".join(counts))
    near = {w: [o for o in edits(w, letters) if o in counts] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("branch", [20_000, 7])
def test_matches_all_pairs(spark, monkeypatch, branch):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", branch)
    rng = random.Random(branch)
    seeds = ["".join(rng.choices("eantiorslé", k=rng.randint(6, 9))) for _ in range(12)]
    words = []
    for seed in seeds:
        chain, n = seed, 700
        while n >= 4:                                  # ever rarer variants of variants
            words += [chain] * n
            for other in rng.sample(sorted(edits(chain, "ex")), 4):
                words += [other] * rng.randint(4, max(5, n // 4))
            chain, n = rng.choice(sorted(edits(chain, "az"))), n // 6
    words += ["banana", "banane"] * 5 + ["abcdef", "bcdefa"] * 9 + ["", None]
    rng.shuffle(words)
    found = [tuple(r) for r in group_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_groups(words)
    assert any(r[2] not in (r[0], r[1]) for r in found)


def test_one_edit():
    for a, b, near in [("abc", "abc", 0), ("abc", "abd", 1), ("abc", "ab", 1), ("abc", "xabc", 1), ("abc", "acb", 0),
                       ("abc", "abcde", 0), ("aab", "ab", 1), ("", "a", 1), ("ab", "ba", 0)]:
        assert one_edit(a, b) == one_edit(b, a) == bool(near)


def test_words_of_texts(documents):
    docs = documents((1, "Été DÉJÀ-vu x2y"), (2, None), (3, ""), (None, "a_b")).selectExpr("*", "1 as word")
    found = sorted((r["doc_id"] or 0, r["word"]) for r in corpus_words(docs).collect())
    assert found == sorted([(1, "Été"), (1, "dÉjÀ"), (1, "vu"), (1, "x"), (1, "y"), (0, "a"), (0, "b")])
    assert group_variants(corpus_words(docs.where("false"))).count() == 0
