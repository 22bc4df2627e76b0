"""Erase the personal data of deleted users from the change archive, the lake and the rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import utf8_text
from tidewater.operators import envelope as env
from tidewater.operators.lake import LakeTable
from tidewater.operators.merge import latest
from tidewater.plans.lake import backfill
from tidewater.schemas import ADDRESSES, RECORD_COLUMNS, USERS
from tidewater.session import run_dir, use_utc
from tidewater.sources.tables import read_change_log

POSITION = ["topic", "partition", "offset", "timestamp"]


def owner(key: Column) -> Column:
    """The row id in a record's key, with or without an envelope.  Tombstones and broken values have one too."""
    text = utf8_text(key)
    return F.coalesce(F.get_json_object(text, "$.payload.id"), F.get_json_object(text, "$.id"))


def owners_to_erase(records: DataFrame) -> DataFrame:
    """``topic, owner`` of users whose newest change is a delete, and of the addresses that last belonged to them."""
    changes = env.valid_changes(records, [USERS, ADDRESSES])
    users = (latest(changes.where(F.col("topic") == USERS.topic).select("id", "op", "ts_ms", "lsn"), ["id"])
             .where("op = 'd'").select("id"))
    held = latest(changes.where((F.col("topic") == ADDRESSES.topic) & (F.col("op") != "d"))
                  .select("id", "ts_ms", "lsn", F.col("after_endereco.usuario_id").alias("user")), ["id"])
    addresses = held.join(users.select(F.col("id").alias("user")), "user", "left_semi").select("id")
    return (users.select(F.lit(USERS.topic).alias("topic"), F.col("id").alias("owner"))
            .unionByName(addresses.select(F.lit(ADDRESSES.topic).alias("topic"), F.col("id").alias("owner"))))


def erase_users(spark: SparkSession, archive: DataFrame, rejects: DataFrame, tables: dict[str, LakeTable], root: str) -> DataFrame:
    """Write the archive and the rejects without the erased records below ``root``, and clear the lake rows.

    ``root/erased`` counts the erased records per topic.  The old archive and
    rejects are only read, so a job that dies midway loses nothing and can run
    again; drop them once this has returned.  Lake rows become deletion markers
    that hold the id and the position of the change.
    """
    archive.where(F.col("topic").isin(USERS.topic, ADDRESSES.topic)).transform(owners_to_erase).write.parquet(f"{root}/owners")
    gone = spark.read.parquet(f"{root}/owners")
    # Records of other topics have no part in the join.
    personal = F.coalesce(F.col("topic").isin(USERS.topic, ADDRESSES.topic), F.lit(False))
    owned = archive.where(personal).withColumn("owner", owner(F.col("key")))
    kept = owned.join(gone, ["topic", "owner"], "left_anti")
    archive.where(~personal).unionByName(kept.select(*archive.columns)).write.parquet(f"{root}/archive")

    # Rejects carry no key: they are found by their place in the log and their text.
    digest = lambda text: F.sha2(text, 256).alias("digest")
    erased = owned.join(gone, ["topic", "owner"], "left_semi")
    places = erased.select(*POSITION, digest(utf8_text(F.col("value")))).distinct()
    (rejects.select("*", digest(F.col("value_text"))).join(places, [*POSITION, "digest"], "left_anti")
     .select(*rejects.columns).write.parquet(f"{root}/rejects"))
    for spec in (USERS, ADDRESSES):
        tables[spec.name].erase(spark, gone.where(F.col("topic") == spec.topic).select(F.col("owner").alias("key")))
    erased.groupBy("topic").agg(F.count("*").alias("records")).write.parquet(f"{root}/erased")
    return spark.read.parquet(f"{root}/archive")


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """The change archive without the records of deleted users and their addresses."""
    use_utc(spark)
    root = run_dir(spark, "erase_deleted_users")
    tables = backfill(spark, folder, f"{root}/lake")
    rejects = spark.read.parquet(f"{root}/lake/rejects")
    return erase_users(spark, read_change_log(spark, folder), rejects, tables, f"{root}/after").select(*RECORD_COLUMNS)
