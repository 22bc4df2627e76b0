"""What came before a row in its group, without putting a whole group in one task.

A window over a group sends all its rows to one task, so one hot key or one
busy broker partition becomes one straggler.  Here each group is cut into
buckets along its order (days, say).  A window looks back inside the bucket, a
second one over a single summary row per bucket looks back across buckets, and
a join brings the two together.  There can be nearly as many summary rows as
rows, so they are merged by key and never copied to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket: Column) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each ``carry`` column: its value on the previous row of the group.

    Rows are ordered by ``order`` within ``group``; the first row of a group
    gets nulls.  Order values should be unique within a group, group columns
    not null, and ``bucket`` must never fall as the order rises.
    """
    cut = df.withColumn("_bucket", bucket)
    keys = [*group, "_bucket"]
    last = cut.groupBy(*keys).agg(F.max_by(F.struct(*carry), F.struct(*order)).alias("_last"))
    earlier = last.select(*keys, F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket")).alias("_earlier"))
    inside = F.lag(F.struct(*carry)).over(Window.partitionBy(*keys).orderBy(*order))
    return (cut.withColumn("_inside", inside).join(earlier.hint("merge"), keys).withColumn("_prev", F.coalesce("_inside", "_earlier"))
            .select(*df.columns, *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carry]))


def with_max_before(df: DataFrame, group: Sequence[str], order: str, value: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` plus ``max_before`` (a struct of ``value``) and ``max_first_before`` (its first field).

    ``max_before`` is the greatest ``value`` among rows of the same group with
    a strictly smaller ``order`` (a number); rows with equal ``order`` do not
    see each other.  ``bucket`` is as in :func:`with_previous`.
    """
    cut = df.withColumn("_bucket", bucket)
    keys = [*group, "_bucket"]
    most = cut.groupBy(*keys).agg(F.max(F.struct(*value)).alias("_most"))
    so_far = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = most.select(*keys, F.max("_most").over(so_far).alias("_earlier"))
    inside = Window.partitionBy(*keys).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_inside", F.max(F.struct(*value)).over(inside)).join(earlier.hint("merge"), keys)
            .withColumn("max_before", F.greatest("_inside", "_earlier"))
            .select(*df.columns, "max_before", F.col(f"max_before.{value[0]}").alias("max_first_before")))
