"""Groups of rows that are tied together by what they share, however long the chain.

Rows and shared values are the nodes of one link table.  Each step hangs every
node's neighbours on the smallest node it knows, until each group is a star
around its smallest member.  Each step is checkpointed to the shared folder, so
plans stay short, and only a count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with ``low``: the smallest of ``a`` and its neighbours."""
    return links.join(links.groupBy("a").agg(F.min(F.least("a", "b")).alias("low")), "a")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for each node of ``links`` (``a, b``) but the smallest of its group, which is the ``root``."""
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        # Larger neighbours move to the smallest node known here ...
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _smallest_neighbour(around).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # ... and then so do the smaller ones and the node itself.
        links = (_smallest_neighbour(links).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def sharing_groups(held: DataFrame) -> DataFrame:
    """``id, group_id, members`` of all ids tied by shared values; ``held`` is ``id, value``, and ids alone are left out.

    Each id is linked to the smallest holder of each of its values, so a value
    that very many ids hold gives one link for each of them.
    """
    held = held.where("id is not null and value is not null").distinct()
    first = held.groupBy("value").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("value", "b")
    tied = connected(held.join(first, "value").select(F.col("id").alias("a"), "b"))
    groups = tied.unionByName(tied.select(F.col("root").alias("node"), "root").distinct())
    sizes = groups.groupBy("root").agg(F.count("*").alias("members"))
    return groups.join(sizes, "root").select(F.col("node").alias("id"), F.col("root").alias("group_id"), "members")
