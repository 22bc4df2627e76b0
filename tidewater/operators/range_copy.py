"""Copies a table that keeps changing, range by range, and settles it with the change log.

Each range of keys is read at its own time, so the copy as a whole matches no
single moment.  The log is followed from before the first read on.  A logged
change wins over a copied row that is not newer, a logged delete removes it, and
what the log does not mention was quiet and is right as copied.  The result
therefore equals a copy taken at rest, whatever the ranges and times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.lake import path_exists
from tidewater.operators.merge import latest

SAMPLE = 10_000


def key_ranges(keys: DataFrame, ranges: int, sample: int = SAMPLE) -> list[tuple[str | None, str | None]]:
    """``ranges`` disjoint key ranges ``[low, high)`` that cover all keys, of about equal size.

    ``keys`` has one text column.  Cuts come from a bounded sample by hash; they
    only balance the work, and a table of few keys gives fewer ranges.
    """
    column = keys.columns[0]
    seen = sorted(r[0] for r in keys.where(F.col(column).isNotNull()).orderBy(F.xxhash64(column)).limit(sample).collect())
    cuts = sorted({seen[len(seen) * i // ranges] for i in range(1, ranges)}) if seen else []
    return list(zip([None, *cuts], [*cuts, None]))


def within(key: str, low: str | None, high: str | None) -> F.Column:
    """Whether a key lies in ``[low, high)``; None is no limit."""
    above = F.lit(True) if low is None else F.col(key) >= low
    return above if high is None else above & (F.col(key) < high)


def copy_ranges(spark: SparkSession, read: Callable[[int, str | None, str | None], DataFrame],
                ranges: list[tuple[str | None, str | None]], path: str) -> DataFrame:
    """Copies each range to a folder of its own below ``path``, and returns all copied rows.

    ``read(number, low, high)`` gives the rows of a range as they are now.  A copy
    that was interrupted goes on with the first range that is not complete; call
    it with the same ranges.
    """
    for number, (low, high) in enumerate(ranges):
        folder = f"{path}/range={number}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            read(number, low, high).write.option("partitionOverwriteMode", "static").mode("overwrite").parquet(folder)
    return spark.read.option("basePath", path).parquet(*[f"{path}/range={n}" for n in range(len(ranges))]).drop("range")


def settle(copied: DataFrame, logged: DataFrame, key: str = "id") -> DataFrame:
    """The copied rows brought up to date with the log, and whether each comes from the log (``from_log``).

    Both have the same columns, with ``op, ts_ms, lsn``.
    """
    both = copied.withColumn("from_log", F.lit(False)).unionByName(logged.withColumn("from_log", F.lit(True)))
    return latest(both, [key], ["ts_ms", "lsn", "from_log"]).where("op <> 'd'")
