"""Mixing sources to target weights, by budgets that run down a tree.

The corpus is a tree of domains, languages and sources.  A token budget starts
at the root.  Each node shares its budget among its children by weight, and no
child gets more than its own leaves can supply.  What one child cannot use goes
to its siblings; a parent passes a shortage on only when its whole subtree is
used up.  Sharing is one sort per family: with children ordered by supply per
unit of weight, running sums give the level at which the budget is spent.

A leaf spends its budget in epochs.  It repeats all its documents as often as
the budget allows, and takes the rest as a prefix of one more epoch, in an order
drawn from the seed.  Where the prefix ends is found from the totals of 1024
slices of that order, so a source with a third of all rows is never sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import DOCUMENT_COLUMNS, stored
from tidewater.llm.token_rollup import token_counter
from tidewater.sources.tables import read_table

LEVELS = ["domain", "lang", "source"]
# Target weights of the nodes of a level, relative to their siblings.  A value that is not listed gets the
# smallest listed weight, so a source counts as one part however much text it has, unless it is given more.
TARGETS = {
    "domain": {"article": 0.9, "note": 0.1},
    "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13},
    "source": {"src0": 3.0, "src1": 2.0, "src2": 2.0, "src3": 1.0},
}
MAX_EPOCHS = 3
SEED = 17
SLICES = 1024


def _leaf() -> list[Column]:
    return [F.when(F.length(F.coalesce("text", F.lit(""))) >= 1000, "article").otherwise("note").alias("domain"),
            F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")]


def leaves(docs: DataFrame) -> DataFrame:
    """``doc_id``, the leaf it belongs to, and its number of tokens."""
    return docs.select("doc_id", *_leaf(), token_counter(docs.sparkSession)("text").alias("tokens"))


def _weight(level: str, targets: dict[str, dict[str, float]]) -> Column:
    """A node's weight; a value that its level's targets do not list gets the smallest listed weight."""
    if level not in targets:
        return F.col("held").cast("double")
    weight = F.lit(min(targets[level].values()))
    for value, target in targets[level].items():
        weight = F.when(F.col(level) == value, F.lit(target)).otherwise(weight)
    return weight


def share_budget(tree: DataFrame, share: float, targets: dict[str, dict[str, float]] = TARGETS,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Each leaf's part of a budget of ``share`` times all tokens: ``domain, lang, source, held, budget``.

    ``tree`` has one row per leaf, with the tokens it holds.
    """
    parents = tree.agg((F.sum("held") * F.lit(float(share))).alias("budget"))
    for depth, level in enumerate(LEVELS):
        above, path = LEVELS[:depth], LEVELS[:depth + 1]
        nodes = (tree.groupBy(*path).agg(F.sum("held").alias("held"))
                 .withColumn("weight", _weight(level, targets)).withColumn("supply", F.col("held") * F.lit(float(max_epochs))))
        nodes = nodes.join(parents.drop("held"), above) if above else nodes.join(F.broadcast(parents))
        family = Window.partitionBy(*above)
        order = family.orderBy(F.try_divide("supply", "weight").asc_nulls_last(), level)
        used_up = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still_open = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        parents = (nodes.withColumn("fill", F.try_divide(F.col("budget") - used_up, still_open))
                   .withColumn("fill", F.coalesce(F.max("fill").over(family), F.lit(0.0)))
                   .select(*path, "held", F.least("supply", F.col("weight") * F.col("fill")).alias("budget")))
    return parents


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64("doc_id", F.lit(seed), epoch)


def epoch_plan(docs: DataFrame, tree: DataFrame, seed: int = SEED) -> DataFrame:
    """For each leaf the number of whole epochs, and where the prefix of the next one ends (null: no prefix)."""
    whole = F.floor(F.try_divide("budget", F.col("held").cast("double")) + 1e-9)
    plan = tree.select(*LEVELS, F.coalesce(whole, F.lit(0)).cast("long").alias("epochs"),
                       (F.col("budget") - F.coalesce(whole, F.lit(0)) * F.col("held")).alias("rest"))
    drawn = (docs.join(plan, LEVELS).where("rest > 0.5").withColumn("order", _order(F.col("epochs"), seed))
             .withColumn("slice", F.shiftright("order", 54)))
    by_slice = Window.partitionBy(*LEVELS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (drawn.groupBy(*LEVELS, "slice").agg(F.sum("tokens").alias("n"))
            .withColumn("before", F.coalesce(F.sum("n").over(by_slice), F.lit(0)))
            .join(plan, LEVELS).where("before < rest").groupBy(*LEVELS)
            .agg(F.max_by("before", "slice").alias("before"), F.max("slice").alias("slice")))
    inside = Window.partitionBy(*LEVELS, "slice").orderBy("order").rangeBetween(Window.unboundedPreceding, -1)
    ends = (drawn.join(last, [*LEVELS, "slice"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
            .where("before < rest").groupBy(*LEVELS).agg(F.max("order").alias("last")))
    return plan.join(ends, LEVELS, "left").select(*LEVELS, "epochs", "last")


def _copies(seed: int) -> Column:
    return F.col("epochs") + F.coalesce(_order(F.col("epochs"), seed) <= F.col("last"), F.lit(False)).cast("long")


def plan_mixture(docs: DataFrame, share: float = 1.0, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The documents with their leaves, and the epoch plan for a budget of ``share`` of all tokens."""
    placed = stored(leaves(docs), "mixture-leaves")
    tree = stored(placed.groupBy(*LEVELS).agg(F.sum("tokens").alias("held")), "mixture-tree")
    return placed, stored(epoch_plan(placed, share_budget(tree, share), seed), "mixture-plan")


def mix(docs: DataFrame, share: float = 1.0, seed: int = SEED) -> DataFrame:
    """How often each document enters the mixture: ``doc_id, domain, lang, source, tokens, copies``, at least once.

    A null language or source is a branch of its own, and a null text holds no
    tokens.  Rows with the same id are drawn together.  An empty table gives no rows.
    """
    placed, plan = plan_mixture(docs, share, seed)
    return (placed.join(plan, LEVELS).withColumn("copies", _copies(seed)).where("copies > 0")
            .select("doc_id", *LEVELS, "tokens", "copies"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture drawn from the whole ``documents`` table."""
    return mix(read_table(spark, folder, "documents"))


def mixed_documents(docs: DataFrame, share: float = 1.0, seed: int = SEED) -> DataFrame:
    """The documents of the mixture, repeated once per epoch they are in; returns the columns of ``documents``."""
    _, plan = plan_mixture(docs, share, seed)
    return (docs.select("doc_id", F.struct(*DOCUMENT_COLUMNS).alias("doc"), *_leaf())
            .join(plan, LEVELS).withColumn("copies", _copies(seed)).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*"))
