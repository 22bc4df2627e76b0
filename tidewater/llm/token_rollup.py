"""Token counts by source, language and tokenizer version, kept up to date by deltas.

A batch brings documents that are new, recounted or gone.  Each change becomes
signed rows: an insert adds a count, a delete takes the old one away, and a
revision does both.  Only the changed documents are looked up in the log of
earlier rows, and totals are sums of small per-batch sums, so nothing is ever
counted twice or from scratch.

Batches commit once.  An attempt writes to a folder of its own, and counts only
when its last file is complete; a batch that has a complete attempt is left as
it is, so replays change nothing.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.byte_bpe import PATTERN, VOCABULARY, read_ranks, vocabulary_path
from tidewater.session import run_dir
from tidewater.sources.tables import read_table

GROUP = ["source", "lang", "version"]
LOG = "doc_id long, source string, lang string, version string, n_tokens long, sign int"
TOTALS = "source string, lang string, version string, n_documents long, n_tokens long"


def _attempts(spark: SparkSession, folder: str) -> dict[int, str]:
    """The complete attempt of each committed batch (the first by name, should two have raced)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch-*/*/totals/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    done: dict[int, str] = {}
    for attempt in sorted(status.getPath().getParent().getParent().toString() for status in found):
        done.setdefault(int(attempt.rsplit("/", 2)[1].removeprefix("batch-")), attempt)
    return done


def _read(spark: SparkSession, attempts: dict[int, str], part: str, schema: str) -> DataFrame:
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{attempt}/{part}" for attempt in attempts.values()])


def commit_batch(folder: str, batch: int, changes: DataFrame) -> bool:
    """Applies one batch of changes to the rollup in ``folder``; False if it was committed before.

    ``changes`` has ``doc_id, source, lang, version, n_tokens``; a null
    ``n_tokens`` deletes the document.  Rows that share an id are one document,
    and the largest count holds; a null id is an id like any other.  Deleting
    an unknown document does nothing.  Batches are numbered in their order.
    """
    spark = changes.sparkSession
    done = _attempts(spark, folder)
    if batch in done:
        return False
    changed = (changes.groupBy("doc_id").agg(F.max(F.struct("n_tokens", *GROUP)).alias("new"))
               .select("doc_id", "new.*").select("doc_id", *GROUP, F.col("n_tokens").cast("long")))
    earlier = _read(spark, {b: a for b, a in done.items() if b < batch}, "log", LOG)
    ids = changed.select(F.col("doc_id").alias("id"))
    live = (earlier.join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
            .groupBy("doc_id", *GROUP, "n_tokens").agg(F.sum("sign").alias("live")).where("live > 0").drop("live"))
    signed = (changed.where("n_tokens is not null").withColumn("sign", F.lit(1))
              .unionByName(live.withColumn("sign", F.lit(-1))))
    attempt = f"{folder}/batch-{batch}/{uuid.uuid4().hex}"
    signed.write.parquet(f"{attempt}/log")
    (spark.read.schema(LOG).parquet(f"{attempt}/log").groupBy(*GROUP)
     .agg(F.sum("sign").alias("n_documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
     .write.parquet(f"{attempt}/totals"))
    return True


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals: ``source, lang, version, n_documents, n_tokens``, without groups that hold no document."""
    return (_read(spark, _attempts(spark, folder), "totals", TOTALS).groupBy(*GROUP)
            .agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")).where("n_documents > 0"))


_encodings: dict[str, tiktoken.Encoding] = {}


def token_counter(spark: SparkSession, vocabulary: str = VOCABULARY, folder: str | None = None):
    """A column function from text to its number of tokens by a vocabulary file; a null text has none."""
    ranks = spark.sparkContext.broadcast(
        [(base64.b64encode(token).decode(), rank) for token, rank in read_ranks(vocabulary_path(vocabulary, folder)).items()])

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if vocabulary not in _encodings:
            _encodings[vocabulary] = tiktoken.Encoding(
                vocabulary, pat_str=PATTERN, special_tokens={},
                mergeable_ranks={base64.b64decode(token): rank for token, rank in ranks.value})
        encode = _encodings[vocabulary].encode_ordinary
        for texts in batches:
            yield pd.Series([len(encode(text or "")) for text in texts], dtype="int64")
    return count


def count_tokens(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """Changes that insert or recount ``docs`` with a vocabulary file, whose name is the tokenizer version."""
    count = token_counter(docs.sparkSession, vocabulary, folder)
    return docs.select("doc_id", "source", "lang", F.lit(vocabulary.rsplit(".", 1)[0]).alias("version"), count("text").alias("n_tokens"))


def corpus_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the ``documents`` table: counted, recounted where another vocabulary fits, and without copies.

    Batch 1 counts every document.  Batch 2 recounts those that are not in
    English with the vocabulary for many languages.  Batch 3 deletes exact copies
    and leaves the one with the smallest id.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    state = run_dir(spark, "token-rollup")
    commit_batch(state, 1, count_tokens(docs, "byte_bpe_50k.tiktoken"))
    commit_batch(state, 2, count_tokens(docs.where("lang <> 'en'"), "byte_bpe_multi_50k.tiktoken"))
    hashed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"))
    first = hashed.groupBy("content").agg(F.min("doc_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = hashed.join(first, "content").where("doc_id > kept")
    none = F.lit(None).cast("string")
    commit_batch(state, 3, copies.select("doc_id", none.alias("source"), none.alias("lang"), none.alias("version"),
                                         F.lit(None).cast("long").alias("n_tokens")))
    return read_totals(spark, state)
