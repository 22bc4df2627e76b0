"""Connected components of a link table, by alternating star steps.

Every node keeps its links to a few smaller nodes and hands its other
neighbours on to the smallest one it knows, until each component is a star
around its smallest node.  Only counts reach the driver; each step is written
to the shared folder, so plans stay short and a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored


def _smallest(links: DataFrame) -> DataFrame:
    """``u, v, least``: each link with the smallest node known at ``u``."""
    least = links.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("least"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the smallest of its component.  ``links`` is ``a, b`` (numbers)."""
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = stored(links, "component-links")
    before = mark(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        known = _smallest(stars)
        # Every smaller neighbour, and the node itself, goes to the smallest one.
        links = stored(known.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                       .where("u <> v").distinct(), "component-links")
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
