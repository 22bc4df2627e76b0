"""Rows whose parent is missing, kept up to date from changes alone.

A batch of changes can touch the list in two ways: a child row changed, or a
parent appeared or went.  Only those children are judged again, so an update
costs what the batch touches and not what the tables hold.  Three keyed logs
hold the state: every row's newest change, the children of each referenced key,
and the verdict on each child.  Newest is by ``(ts_ms, lsn)``, so the list does
not depend on how changes are batched or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.keyed_log import KeyedLog
from tidewater.operators.merge import latest
from tidewater.schemas import FOREIGN_KEYS, TableSpec

ROW = ["source_table", "id"]


class OrphanList:
    """The list of orphans below the folder ``root``; each child table refers to one parent table."""

    def __init__(self, root: str, foreign_keys: Sequence[tuple[TableSpec, str, TableSpec]] = FOREIGN_KEYS):
        self.foreign_keys = foreign_keys
        self.rows = KeyedLog(f"{root}/rows", "source_table string, id string, op string, ts_ms bigint, lsn bigint, "
                                             "parent string, reference string", ROW, order=["ts_ms", "lsn"])
        self.children = KeyedLog(f"{root}/children", "parent string, reference string, source_table string, id string",
                                 ["parent", "reference"], ["parent", "reference", *ROW])
        self.verdicts = KeyedLog(f"{root}/verdicts", "source_table string, id string, orphan boolean, missing_key string, "
                                                     "child_ts_ms bigint, parent_deleted_ms bigint", ROW)

    def _referring(self, changes: DataFrame) -> DataFrame:
        """Changes in the shape of ``rows``, from decoded changes with their row images."""
        parent, reference = F.lit(None).cast("string"), F.lit(None).cast("string")
        for child, column, of in self.foreign_keys:
            here = F.col("source_table") == child.name
            parent = F.when(here, F.lit(of.name)).otherwise(parent)
            reference = F.when(here, F.col(f"after_{child.table}.{column}")).otherwise(reference)
        return changes.select(*ROW, "op", "ts_ms", "lsn", parent.alias("parent"), reference.alias("reference"))

    def update(self, spark: SparkSession, changes: DataFrame) -> None:
        """Brings the list up to date with decoded changes; applying them again changes nothing."""
        held = []

        def kept(df: DataFrame) -> DataFrame:
            held.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return held[-1]
        try:
            new = kept(latest(self._referring(changes), ROW))
            before = self.rows.find(spark, new).select(*ROW, F.struct("ts_ms", "lsn").alias("was"), F.col("op").alias("was_op"))
            fresh = kept(new.join(before, ROW, "left").where("was is null or struct(ts_ms, lsn) > was"))
            moved = fresh.where("op = 'd' or was_op is null or was_op = 'd'")
            waiting = self.children.find(spark, moved.select(F.col("source_table").alias("parent"), F.col("id").alias("reference")))
            touched = kept(fresh.where("parent is not null").select(*ROW).unionByName(waiting.select(*ROW)).distinct())

            def now(keys: DataFrame) -> DataFrame:
                return latest(self.rows.find(spark, keys).unionByName(new.join(keys.select(*ROW).distinct(), ROW, "left_semi")),
                              ROW, ["ts_ms", "lsn"])
            child = kept(now(touched))
            parents = now(child.where("reference is not null").select(F.col("parent").alias("source_table"), F.col("reference").alias("id")))
            parents = parents.select(F.col("source_table").alias("parent"), F.col("id").alias("reference"),
                                     F.col("op").alias("parent_op"), F.col("ts_ms").alias("parent_ms"))
            missing = F.col("parent_op").isNull() | (F.col("parent_op") == "d")
            self.verdicts.add(spark, child.join(parents, ["parent", "reference"], "left").select(
                *ROW, ((F.col("op") != "d") & F.col("reference").isNotNull() & missing).alias("orphan"),
                F.col("reference").alias("missing_key"), F.col("ts_ms").alias("child_ts_ms"), F.col("parent_ms").alias("parent_deleted_ms")))
            # Last, because what counts as fresh depends on them: a batch that dies before is judged again.
            self.children.add(spark, new.where("reference is not null"))
            self.rows.add(spark, new)
        finally:
            for df in held:
                df.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """``relation, child_id, missing_key, child_ts_ms, parent_deleted_ms`` (null if the parent was never seen)."""
        relation = F.lit(None).cast("string")
        for child, column, _ in self.foreign_keys:
            relation = F.when(F.col("source_table") == child.name, F.lit(f"{child.table}.{column}")).otherwise(relation)
        return self.verdicts.all(spark).where("orphan").select(
            relation.alias("relation"), F.col("id").alias("child_id"), "missing_key", "child_ts_ms", "parent_deleted_ms")
