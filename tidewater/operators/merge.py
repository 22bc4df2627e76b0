"""Keyed reductions: the latest change per key, and distinct changes.

``latest`` is an arg-max by ``(ts_ms, lsn)``.  It ranks with ``row_number``,
which Spark plans with a partial group limit before the shuffle, so a hot key
reaches the final stage as one row per map task, not as all of its changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("ts_ms", "lsn")


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values (nulls lowest)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def distinct_changes(changes: DataFrame, identity: Sequence[str], extra: Sequence[str] = (),
                     delivered: str | None = "timestamp") -> DataFrame:
    """One row per change identity; repeated deliveries collapse.

    ``extra`` columns are equal across deliveries of one change and ride along.
    With ``delivered``, the change keeps its earliest record time as
    ``delivered`` and that record's partition as ``partition``.
    """
    aggs = [F.first(c, ignorenulls=True).alias(c) for c in extra]
    if delivered:
        first = F.min(F.struct(F.col(delivered).alias("t"), F.col("partition").alias("p"), F.col("offset").alias("o")))
        aggs.append(first.alias("_first"))
    out = changes.groupBy(*identity).agg(*aggs) if aggs else changes.select(*identity).distinct()
    if delivered:
        out = (out.withColumn("delivered", F.col("_first.t"))
               .withColumn("partition", F.col("_first.p"))
               .withColumn("offset", F.col("_first.o")).drop("_first"))
    return out
