"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the session's shared folder and read back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def text_key(text: str = "text") -> Column:
    """Tells apart rows that share a document id but not a text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
