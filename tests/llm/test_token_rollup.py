"""Totals after inserts, revisions and deletes, and batches that are replayed or half written."""

from tidewater.llm.token_rollup import _attempts, commit_batch, corpus_token_totals, read_totals

SCHEMA = "doc_id long, source string, lang string, version string, n_tokens long"


def totals(spark, folder):
    return {tuple(r)[:3]: tuple(r)[3:] for r in read_totals(spark, folder).collect()}


def test_deltas_add_up(spark, scratch):
    batch = lambda *rows: spark.createDataFrame(list(rows), SCHEMA)
    assert commit_batch(scratch, 1, batch((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7),
                                          (None, "a", "en", "v1", 1), (2, "a", "en", "v1", 5)))
    assert totals(spark, scratch) == {("a", "en", "v1"): (3, 16), (None, None, "v1"): (1, 7)}
    second = batch((1, "a", "en", "v2", 8), (3, None, None, None, None), (9, None, None, None, None))
    assert commit_batch(scratch, 2, second)
    expected = {("a", "en", "v1"): (2, 6), ("a", "en", "v2"): (1, 8)}
    assert totals(spark, scratch) == expected
    assert not commit_batch(scratch, 2, second) and totals(spark, scratch) == expected
    # An attempt that broke off before its totals were complete does not count.
    batch((7, "a", "en", "v1", 100)).write.parquet(f"{scratch}/batch-3/broken/log")
    assert totals(spark, scratch) == expected and set(_attempts(spark, scratch)) == {1, 2}
    assert commit_batch(scratch, 3, batch((1, None, None, None, None)))
    assert totals(spark, scratch) == {("a", "en", "v1"): (2, 6)}
    assert commit_batch(scratch, 4, batch().where("false")) and totals(spark, scratch) == {("a", "en", "v1"): (2, 6)}


def test_corpus_totals(spark, documents, scratch):
    documents((1, "hello world"), (2, "hello world"), (3, "hallo welt", "de", "s"), (4, None), (5, "")).write.parquet(
        f"{scratch}/documents.parquet")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in corpus_token_totals(spark, scratch).collect()}
    assert rows[("site", "en", "byte_bpe_50k")] == (2, 2)
    assert rows[("s", "de", "byte_bpe_multi_50k")][0] == 1 and len(rows) == 2
