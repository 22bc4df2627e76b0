"""Quality rules: per-document counts, and lines that too many documents of a host share.

The boilerplate rule looks across documents.  Every line is normalised (lower
case, no blanks at its ends) and hashed; for each host the rule counts the distinct
documents that hold the line.  Lines above the limit are boilerplate and are
removed, and a document left with too small a share of its text is rejected.

Copies of one document are not boilerplate, or a much-copied text would vanish
before deduplication could keep one copy of it.  Equal texts therefore count as
one document.  Copies with small changes are different texts and make their
common lines boilerplate; so that such a text does not vanish either, one of the
documents that would be rejected for the same lines is spared and stays whole.

Everything is DataFrame expressions.  The text is read once; what follows works
on a stored table of line hashes, and counts are combined before each shuffle,
so a host or a line with a third of all rows costs each task one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOCUMENT_COLUMNS, let, stored, text_key
from tidewater.sources.tables import read_table

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MAX_DOCUMENTS = 10
MIN_KEPT_SHARE = 0.5

# A window's position takes the low bits of a sort key and part of its hash the rest.
POSITION_BITS = 28
POSITION_MASK = (1 << POSITION_BITS) - 1


def _sharing(keys: Column) -> Column:
    """Positions whose sort key has the same hash part as another one's."""
    close = F.lit(POSITION_MASK)
    return let(F.sort_array(keys), lambda s: F.transform(
        F.filter(s, lambda x, i: (F.try_subtract(F.get(s, i + 1), x) < close)
                 | (F.try_subtract(x, F.get(s, i - 1)) < close)),
        lambda x: x.bitwiseAND(close)))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the array holds twice or more.

    Windows are compared by 64-bit hash in two sorts, on the low 36 bits and
    then, among the windows that agree there, on the high 28.  Sort keys that
    are closer than a position's range share their hash part; a gap too wide for
    a number is none.
    """
    count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)])),
                     F.lit(1), count)

    def covered(found: Column) -> Column:
        reach = F.transform(found, lambda p, i: F.coalesce(F.least(F.get(found, i + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(hashes, lambda h: let(
        _sharing(F.transform(h, lambda x, i: F.shiftleft(x, POSITION_BITS).bitwiseOR(i.cast("long")))),
        lambda near: let(F.sort_array(_sharing(F.transform(near, lambda p: F.shiftleft(
            F.shiftrightunsigned(F.get(h, p.cast("int")), 64 - POSITION_BITS), POSITION_BITS).bitwiseOR(p)))), covered)))


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _word_counts(text: Column) -> Column:
    return let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_window_words(words).alias("n_repeat_words")))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def line_features(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, host and distinct lines (hash and length each)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    with_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    lines = let(with_words, lambda lines: F.struct(
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.array_distinct(F.transform(lines, lambda line: F.struct(
            _line_key(line).alias("line"), F.length(F.btrim(line, F.lit(BLANKS))).alias("chars")))).alias("lines")))
    return (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), text_key().alias("text_key"),
                        _word_counts(text).alias("counts"), lines.alias("found"),
                        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "host", "text_key", "counts.*", "n_symbols",
                    "found.*"))


def boilerplate_lines(features: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``host, line, documents`` of the lines that more than ``max_documents`` different texts of a host hold."""
    return (features.select("host", "text_key", F.explode("lines.line").alias("line"))
            .distinct().groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
            .where(F.col("documents") > max_documents))


def _without_spared(removed: DataFrame) -> DataFrame:
    """``removed`` without one text of those that are ``depleted`` for the same lines, and without its copies.

    Texts belong together by the rarest line they lose: a text's own lines are
    rarer than the menus it shares with others.
    """
    spared = (removed.where("depleted").groupBy("host", "rarest").agg(F.min("text_key").alias("text_key"))
              .select("host", "text_key").distinct())
    return removed.join(spared, ["host", "text_key"], "left_anti")


def judge_documents(docs: DataFrame, max_documents: int = MAX_DOCUMENTS,
                    min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """The verdict on every document, and the lines to remove from it.

    Returns ``doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, removed_chars, removed_lines, kept``.  A null
    text counts as empty and fails; a null source is a host of its own; a
    repeated row is judged like its twin.  Of the texts that are depleted for the
    same lines one is kept whole.  An empty table gives no rows.
    """
    features = stored(line_features(docs.select("doc_id", "text", "source")), "line-features")
    own = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda total, x: total + x)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("removed_chars", F.lit(0))
    removed = (features.select("row", "host", "text_key", own.alias("own"), failed.alias("failed"), F.explode("lines").alias("l"))
               .select("row", "host", "text_key", "own", "failed", "l.*")
               .join(boilerplate_lines(features, max_documents), ["host", "line"])
               .groupBy("row", "host", "text_key", "own", "failed")
               .agg(F.sum("chars").alias("removed_chars"), F.collect_list("line").alias("removed_lines"),
                    F.min(F.struct("documents", "line")).alias("rarest"))
               .withColumn("depleted", ~F.col("failed") & (F.col("own") - F.col("removed_chars") < min_kept_share * F.col("own"))))
    removed = _without_spared(stored(removed, "shared-lines")).select("row", "removed_chars", "removed_lines")
    return (features.join(removed, "row", "left")
            .select("doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), lost.cast("long").alias("removed_chars"), "removed_lines",
                    (~failed & (own - lost >= min_kept_share * own)).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of the ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents")).drop("text_key", "removed_lines")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; returns the columns of ``documents``."""
    verdicts = (judge_documents(docs).where("kept").groupBy("doc_id", "text_key")
                .agg(F.first("removed_lines").alias("removed_lines")).withColumnRenamed("doc_id", "id"))
    own = docs.select(*DOCUMENT_COLUMNS, text_key().alias("key"))
    left = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.array_join(F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains("removed_lines", _line_key(line))), "\n"))
    return (own.join(verdicts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")))
            .select("doc_id", left.alias("text"), "lang", "source")
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))
