"""Repair of user changes that the upsert stream rejected but that can be read after all."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import envelope as env
from tidewater.operators.lake import LakeTable
from tidewater.operators.merge import latest
from tidewater.operators.switched import SwitchedTable
from tidewater.plans.lake import stream_upsert
from tidewater.schemas import USERS
from tidewater.session import run_dir
from tidewater.sources.tables import table_path

# A whole number in quotes as the value of ``idade``.  Inside a text value the quotes would be escaped.
QUOTED_AGE = r'"idade"(\s*:\s*)" *\+?(-?)0*([0-9]+) *"'
VERSION = ["id", "ts_ms", "lsn"]


def repaired_text(text: Column) -> Column:
    """A change value with quoted ages as numbers, and a bare payload put into an envelope."""
    members = F.json_object_keys(text)
    bare = F.array_contains(members, "op") & ~F.array_contains(members, "payload")
    numbers = F.regexp_replace(text, QUOTED_AGE, r'"idade"$1$2$3')
    return F.when(bare, F.concat(F.lit('{"payload":'), numbers, F.lit("}"))).otherwise(numbers)


def repair_rejects(spark: SparkSession, table: LakeTable, root: str) -> DataFrame:
    """Merge what can be repaired of ``root/rejects`` into the users table; returns all versions that repairs brought.

    Only changes newer than the stored version of their user are merged, so no
    other day is rewritten and a second run changes nothing.  The rejects that
    stay are listed with their reason in ``root/unrepaired``.
    """
    rejected = spark.read.parquet(f"{root}/rejects").where(F.col("topic") == USERS.topic)
    again = env.decode_changes(rejected.select(
        repaired_text(F.col("value_text")).cast("binary").alias("value"), "topic", "partition", "offset", "timestamp",
        F.col("reason").alias("first_reason"), F.col("value_text").alias("rejected_text")), [USERS])
    (again.where(F.col("reason").isNotNull())
     .select("topic", "partition", "offset", "timestamp", F.col("first_reason").alias("reason"),
             F.col("rejected_text").alias("value_text"))
     .write.mode("overwrite").parquet(f"{root}/unrepaired"))
    rows = latest(env.lake_columns(again.where(F.col("reason").isNull()), USERS), [USERS.key])
    position = lambda side: F.struct(*[F.coalesce(F.col(f"{side}.{c}"), F.lit(-2**63)) for c in ("ts_ms", "lsn")])
    stored = table.read_all(spark).select(*VERSION)
    newer = (rows.alias("r").join(stored.alias("s"), F.col("r.id") == F.col("s.id"), "left")
             .where(F.col("s.id").isNull() | (position("r") > position("s"))).select("r.*"))
    # Noted before they are merged: a job that dies in between still knows which versions are repairs.
    noted = f"{root}/repairs/run={uuid.uuid4().hex}"
    newer.write.parquet(noted)
    table.apply(spark, spark.read.parquet(noted))
    return spark.read.parquet(f"{root}/repairs").select(*VERSION).distinct()


def repair_rejected_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Current users after the repair of rejected changes, and whether a repair brought their version."""
    root = run_dir(spark, "repair")
    table = SwitchedTable(f"{root}/usuarios", USERS, name=f"repaired_{uuid.uuid4().hex[:12]}")
    stream_upsert(spark, table_path(folder, "change_log"), root, table=table)
    repairs = repair_rejects(spark, table, root).withColumn("repaired", F.lit(True))
    users, same = table.read(spark).alias("u"), [F.col(f"u.{c}").eqNullSafe(F.col(f"r.{c}")) for c in VERSION]
    return (users.join(repairs.alias("r"), same, "left")
            .select(*[f"u.{c}" for c in ("id", "nome", "sobrenome", "idade", "telefone", "email", "op", "ts_ms", "lsn")],
                    F.coalesce("repaired", F.lit(False)).alias("repaired")))
