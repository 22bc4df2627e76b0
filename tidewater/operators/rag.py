"""Embedding, index storage, prompt assembly and answer generation.

Models are supplied by the caller:

* an embedder has ``name``, ``dim`` and ``encode(texts) -> array (n, dim)``;
  it runs in an iterator pandas UDF, created once per task;
* a language model has ``name`` and ``complete(prompts, **params) -> list[str]``;
  it runs in ``mapInPandas`` with one client per partition, and the number of
  partitions bounds how many calls run at once.

``HashingEmbedder`` is the offline default: it hashes words into signed
buckets and normalises the vector.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidewater.operators.lake import path_exists

# Generation settings: at most 1024 new tokens, greedy, top-p 0.5, no stop sequences, no penalties.
GENERATION = {"max_tokens": 1024, "temperature": 0.0, "top_p": 0.5, "stop": None,
              "presence_penalty": 0.0, "frequency_penalty": 0.0}

# Texts that the embedding model gets in one call, so that a worker's memory does not follow the batch.
TEXTS_AT_ONCE = 512

PROMPT_TEMPLATE = ("Answer the question using only the context below. If the context does not hold the "
                   "answer, say so.\n\nContext:\n{context}\n\nQuestion: {question}\nAnswer:")


def _word_hash(word: str) -> int:
    try:
        import xxhash
        return xxhash.xxh64_intdigest(word)
    except ImportError:
        import hashlib
        return int.from_bytes(hashlib.blake2b(word.encode(), digest_size=8).digest(), "big")


@dataclass(frozen=True)
class HashingEmbedder:
    """Signed feature hashing of lower-cased words into ``dim`` buckets, L2-normalised.

    Deterministic and model-free: equal texts get equal vectors on every
    worker.  It runs like any caller model, one Arrow batch at a time.
    """

    dim: int = 128
    name: str = "feature-hashing-128"

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        for r, t in enumerate(texts):
            for w in _WORD.findall((t or "").lower()):
                h = _word_hash(w)
                out[r, h % self.dim] += 1.0 if (h >> 20) & 1 == 0 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0).astype(np.float32)


_WORD = re.compile(r"\w+", re.UNICODE)


def embed(df: DataFrame, text_col: str, model, out: str = "embedding") -> DataFrame:
    """Add ``out`` = the model's vector of ``text_col`` (array<float>)."""
    @pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                vecs = np.asarray(model.encode(texts[start:start + TEXTS_AT_ONCE].fillna("").tolist()), dtype=np.float32)
                yield pd.Series(list(vecs))

    return df.withColumn(out, encode(F.col(text_col)))


def store_index(spark: SparkSession, chunks: DataFrame, model, path: str) -> DataFrame:
    """Embed chunks once and store them at ``path``; a complete stored copy is reused.

    The caller's ``path`` must stand for the chunks' content and the model.
    """
    if not path_exists(spark, f"{path}/chunks/_SUCCESS"):
        embed(chunks, "text", model).write.mode("overwrite").parquet(f"{path}/chunks")
    return spark.read.parquet(f"{path}/chunks")


def refresh_index(spark: SparkSession, chunks: DataFrame, model, earlier: DataFrame, path: str) -> DataFrame:
    """Store an index of ``chunks`` at ``path``, taking vectors from ``earlier`` where it holds the same text.

    Each text that ``earlier`` lacks goes to the model once.  ``earlier`` must
    come from the same model; it stays readable.  ``reused`` tells which
    vectors were taken over.
    """
    if not path_exists(spark, f"{path}/refreshed/_SUCCESS"):
        held = earlier.select("text", "embedding").dropDuplicates(["text"])
        new = embed(chunks.select("text").distinct().join(held, "text", "left_anti"), "text", model)
        vectors = held.withColumn("reused", F.lit(True)).unionByName(new.withColumn("reused", F.lit(False)))
        chunks.join(vectors, "text").write.mode("overwrite").parquet(f"{path}/refreshed")
    return spark.read.parquet(f"{path}/refreshed")


def assemble(hits: DataFrame, chunks: DataFrame, questions: DataFrame, key: str = "chunk_key",
             template: str = PROMPT_TEMPLATE) -> DataFrame:
    """One prompt per question: its hits' texts in rank order, a blank line apart.

    Hits carry identifiers only; the texts are joined back here, so the
    ranking never moves chunk text through a shuffle.
    """
    texts = hits.join(chunks.select(key, "text").dropDuplicates([key]), key)
    grouped = texts.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_hits"))
    ctx = F.array_join(F.transform("_hits", lambda h: h["text"]), "\n\n")
    parts = template.split("{context}")
    before, after = parts[0], parts[1]
    qparts = after.split("{question}")
    prompt = F.concat(F.lit(before), F.col("context"), F.lit(qparts[0]), F.col("question"), F.lit(qparts[1]))
    return (grouped.join(questions.select("question_id", "question"), "question_id")
            .select("question_id", "question", F.size("_hits").cast("int").alias("n_chunks"), ctx.alias("context"))
            .withColumn("prompt", prompt))


@dataclass(frozen=True)
class ExtractiveModel:
    """Offline stand-in for a language model: answers with the context sentence sharing most words."""

    name: str = "extractive-stand-in"

    def complete(self, prompts: list[str], max_tokens: int = 1024, **_) -> list[str]:
        out = []
        for p in prompts:
            ctx, _, q = p.partition("\n\nQuestion: ")
            q = q.split("\nAnswer:")[0]
            words = set(w.lower() for w in q.split())
            best, score = "", -1
            for s in ctx.replace("\n", " ").split(". "):
                sc = len(words & set(w.lower() for w in s.split()))
                if sc > score:
                    best, score = s, sc
            out.append(" ".join(best.split()[:max_tokens]))
        return out


def generate(prompts: DataFrame, model, store: str, concurrency: int = 4, key: str = "question_id") -> DataFrame:
    """Answer each prompt once: prompts already in ``store`` are not sent to the model again.

    Answers are appended to the Parquet table at ``store``; a retried task
    only rewrites its own output.  A key whose prompt changed is answered anew.
    """
    spark = prompts.sparkSession
    schema = f"{key} bigint, prompt string, answer string, model string"
    # Retrieval runs once, though the prompts are used twice.
    prompts = prompts.select(key, "prompt").checkpoint()
    todo = prompts
    if path_exists(spark, store):
        todo = prompts.join(spark.read.schema(schema).parquet(store), [key, "prompt"], "left_anti")
    name = model.name

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            answers = model.complete(b["prompt"].tolist(), **GENERATION)
            yield pd.DataFrame({key: b[key], "prompt": b["prompt"], "answer": answers, "model": name})

    (todo.select(key, "prompt").repartition(concurrency, key)
     .mapInPandas(call, schema).write.mode("append").parquet(store))
    return spark.read.schema(schema).parquet(store).join(prompts, [key, "prompt"], "left_semi")
