"""Budgets against hand-worked trees, and drawn epochs against their budgets."""

from collections import Counter

from tidewater.llm.byte_bpe import Encoder, read_ranks, vocabulary_path
from tidewater.llm.mixture import TARGETS, leaves, mix, mixed_documents, share_budget

COLUMNS = "domain string, lang string, source string, held long"


def shares(spark, rows, share, targets, epochs=1):
    out = share_budget(spark.createDataFrame(rows, COLUMNS), share, targets, epochs).collect()
    return {(r["domain"], r["lang"], r["source"]): round(r["budget"], 6) for r in out}


def test_siblings_take_a_shortage_before_other_branches(spark):
    rows = [("a", "en", "x", 10), ("a", "en", "y", 90), ("a", "de", "x", 100), ("b", "en", "x", 200)]
    equal = {level: {"-": 1.0} for level in ("domain", "lang", "source")}
    assert shares(spark, rows, 0.5, equal) == {("a", "en", "x"): 10, ("a", "en", "y"): 40, ("a", "de", "x"): 50, ("b", "en", "x"): 100}
    assert shares(spark, rows, 1.0, equal) == {(d, l, s): n for d, l, s, n in rows}
    few = [("a", "en", "x", 10), ("a", "de", "x", 10), ("b", "en", "x", 200)]
    assert shares(spark, few, 100 / 220, equal) == {("a", "en", "x"): 10, ("a", "de", "x"): 10, ("b", "en", "x"): 80}
    assert shares(spark, few, 2.0, equal, epochs=3)[("a", "en", "x")] == 30


def test_sources_have_target_weights_and_pass_on_a_shortage(spark):
    rows = [("article", "en", "src0", 9000), ("article", "en", "src8", 1000), ("article", "en", "new", 10)]
    # Three parts to one, whatever the sources hold; what the smallest lacks goes to both siblings.
    assert shares(spark, rows, 2010 / 10010, TARGETS) == {
        ("article", "en", "src0"): 1500, ("article", "en", "src8"): 500, ("article", "en", "new"): 10}


def test_budgets_count_tokens(documents):
    encode = Encoder(read_ranks(vocabulary_path())).encode
    texts = ["The weather will be fine tomorrow.", "Morgen wird das Wetter überall schön.", "", None, "<|endoftext|> it's\u00a0\n\n  42",
             "ab" * 3000, "日本語 😀\tx"]
    assert {r["doc_id"]: r["tokens"] for r in leaves(documents(*enumerate(texts))).collect()} == {
        i: len(encode(t or "")) for i, t in enumerate(texts)}


def test_documents_fill_their_budgets(documents):
    rows = [(i, "x" * 400, "en", "s0" if i % 3 else "s1") for i in range(600)] + [(1000 + i, "y" * 2000, "de", "s2") for i in range(9)]
    rows += [(2000, None, None, None), (None, "z" * 40, "en", "s1")]
    docs = documents(*rows).selectExpr("*", "1 as epochs", "2 as copies", "3 as domain")
    half = mix(docs, share=0.5)
    drawn = half.selectExpr("sum(tokens * copies)").first()[0]
    encode = Encoder(read_ranks(vocabulary_path())).encode
    x, y, z = len(encode("x" * 400)), len(encode("y" * 2000)), len(encode("z" * 40))
    # Each leaf may go over its budget by a part of one document.
    assert abs(drawn - 0.5 * (600 * x + 9 * y + z)) <= 2 * x + y
    assert {r["doc_id"]: r["copies"] for r in half.collect()} == {r["doc_id"]: r["copies"] for r in mix(docs, share=0.5).collect()}
    assert {r["doc_id"] for r in mix(docs, share=0.5, seed=1).collect()} != {r["doc_id"] for r in half.collect()}
    copies = {r["doc_id"]: r["copies"] for r in mix(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter(r["doc_id"] for r in mixed.collect()) == copies
    assert mix(docs.where("false")).count() == 0 and mixed_documents(docs.where("false")).count() == 0
