"""Language identification by rank order of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters, in order.  A text gets a profile of its own, and its distance to a
language is how far each of its n-grams is out of place: the difference of the
two ranks, or the length of a profile where the language does not list the
n-gram.  The nearest language wins.

N-grams are counted word by word: every run of other characters than letters
counts as one blank, and an n-gram may begin or end with it.  Case and combining
marks do not matter.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

PROFILE = 1000            # n-grams in a profile
MAX_LANGUAGES = 10_000    # more than there are; a column with more values holds something else
UNKNOWN = "und"
BLANK = 32
PIECE = 1 << 20           # characters counted at a time

_folding: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """For each code point: its lower-case letter, 0 for a combining mark, else a blank.  Built once per process."""
    if not _folding:
        table = np.full(sys.maxunicode + 1, BLANK, dtype=np.int64)
        for code in range(sys.maxunicode + 1):
            char = chr(code)
            if char.isalpha():
                table[code] = ord(char.lower()[0])
            elif code > 127 and unicodedata.category(char)[0] == "M":
                table[code] = 0
        _folding.append(table)
    return _folding[0]


def letters(text: str) -> np.ndarray:
    """The words of a text as code points in lower case, with one blank before, between and after them."""
    codes = np.frombuffer(unicodedata.normalize("NFC", text).encode("utf-32-le"), dtype=np.uint32)
    folded = _fold_table()[codes]
    folded = np.concatenate(([BLANK], folded[folded > 0], [BLANK]))
    return folded[np.concatenate(([True], (folded[1:] != BLANK) | (folded[:-1] != BLANK)))]


def gram_counts(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams in ``codes``, each packed into one number (21 bits a letter), and how often each occurs."""
    found = []
    for at in range(0, len(codes), PIECE):
        part = codes[at:at + PIECE + 2]
        one, inner = part[:PIECE], part != BLANK
        two = (part[:-1] << 21 | part[1:])[:PIECE]
        three = (part[:-2] << 42 | part[1:-1] << 21 | part[2:])[:PIECE]
        found.append(np.unique(np.concatenate((one[one != BLANK], two, three[inner[1:-1][:PIECE]])), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties go to the smaller number."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """The profile of every language in ``labelled`` (``text, lang``), from all its rows with a text and a language.

    Only the profiles reach the driver: ``size`` numbers for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list[np.ndarray]] = {}
            held = 0

            def counted() -> Iterator[pa.RecordBatch]:
                for lang, parts in rows.items():
                    grams, counts = gram_counts(np.concatenate([[BLANK], *parts]))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})
                rows.clear()
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                codes = letters(text.as_py())
                rows.setdefault(lang.as_py(), []).append(codes[1:])
                held += len(codes)
                if held >= PIECE:
                    yield from counted()
                    held = 0
            yield from counted()

    counts = (labelled.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    lists = top.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("rank", "gram"))).alias("grams"))
    found = lists.select("lang", "grams.gram").limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"the labels hold more than {MAX_LANGUAGES} values, so they are no languages")
    return {lang: grams for lang, grams in sorted(map(tuple, found))}


class Profiles:
    """Distances of a text to all languages at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE):
        self.languages, self.size = list(profiles), size
        self.grams = np.unique(np.concatenate([np.array(p, dtype=np.int64) for p in profiles.values()] or [[0]]))
        self.ranks = np.full((len(profiles), len(self.grams)), size, dtype=np.int64)
        for row, grams in zip(self.ranks, profiles.values()):
            row[np.searchsorted(self.grams, np.array(grams, dtype=np.int64))] = np.arange(len(grams))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The nearest language (among equals the first by name), and 1 minus its distance's share of the greatest possible."""
        codes = letters(text or "")
        if len(codes) < 3 or not self.languages:
            return UNKNOWN, 0.0
        own = ranked(*gram_counts(codes), self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], self.size)
        distance = np.where(ranks < self.size, np.abs(ranks - np.arange(len(own))), self.size).sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], 1.0 - float(distance[best]) / (self.size * len(own))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole ``text`` alone.

    A text that is null or has no letter gets ``und`` and 0; so does every text
    where there are no profiles.  Repeated rows are judged one by one.
    """
    known = docs.sparkSession.sparkContext.broadcast(profiles)
    ready: list[Profiles] = []

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not ready:
            ready.append(Profiles(known.value, size))
        for texts in batches:
            yield pd.DataFrame([ready[0].nearest(text) for text in texts], columns=["lang_pred", "score"])
    return docs.withColumn("_found", judge("text")).select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them: ``doc_id, held_out, lang_pred, score``.

    Documents are held out by a checksum of their id, so that accuracy can be
    measured on texts that no profile has seen.  A null id is not held out.
    """
    docs = (read_table(spark, folder, "documents")
            .select("doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")))
    profiles = learn_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
