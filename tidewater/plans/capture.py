"""Jobs that turn exports into changes, load them, and reconcile them with the lake.

Every job takes ``(spark, folder)``.  Rejected export rows are written with a
reason below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import int32_from_text
from tidewater.operators import capture, exports
from tidewater.operators.merge import latest
from tidewater.plans.changes import current_user_rows, user_changes, user_rows
from tidewater.schemas import USERS
from tidewater.session import run_dir, shared_dir, use_utc
from tidewater.sources.tables import read_table

COMPARED = ("nome", "sobrenome", "idade", "telefone", "email")


def _users_export(spark: SparkSession, folder: str, name: str = "usuario") -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def write_rejects(spark: SparkSession, rejected: DataFrame, job: str) -> str:
    """Store rejected rows with their reason in a fresh folder of the shared area."""
    path = f"{run_dir(spark, job)}/rejects"
    rejected.write.mode("overwrite").parquet(path)
    return path


def snapshot_events(spark: SparkSession, folder: str, ts_ms: int = capture.DEFAULT_SNAPSHOT_MS) -> DataFrame:
    """Each accepted exported user once, as a snapshot-read change."""
    ex = _users_export(spark, folder)
    write_rejects(spark, exports.rejected(ex), "snapshot_events")
    rows = exports.converted(exports.accepted(ex), USERS)
    return capture.snapshot_changes(rows, USERS, ts_ms)


def _accepted(df: DataFrame) -> DataFrame:
    return exports.accepted(df)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Create, update and delete events between the earlier and the current users export."""
    old = _accepted(_users_export(spark, folder, "usuario_prev"))
    new = _accepted(_users_export(spark, folder, "usuario"))
    # Ids exported with differing rows in either snapshot are left out of the diff.
    unsure = (exports.classify(_users_export(spark, folder, "usuario_prev"))
              .unionByName(exports.classify(_users_export(spark, folder, "usuario")))
              .where(F.col("reason") == "conflicting_rows").select("id"))
    old, new = old.join(unsure, "id", "left_anti"), new.join(unsure, "id", "left_anti")
    return capture.diff(old, new, "id", USERS.columns[1:])


def envelope_encode(spark: SparkSession, folder: str, ts_ms: int = capture.DEFAULT_SNAPSHOT_MS) -> DataFrame:
    """Accepted exported users as keyed snapshot records in the broker's JSON envelope."""
    rows = exports.converted(exports.accepted(_users_export(spark, folder)), USERS)
    return capture.encode(capture.snapshot_changes(rows, USERS, ts_ms), USERS)


def reconcile_export_with_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Users missing from the lake, missing from the export, or differing between them."""
    ex = exports.accepted(_users_export(spark, folder)).withColumn("idade", int32_from_text(F.col("idade")))
    lake = current_user_rows(spark, folder)
    e = ex.select("id", F.struct(*COMPARED).alias("e"))
    k = lake.select("id", F.struct(*COMPARED).alias("k"))
    j = e.join(k, "id", "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"k.{c}")), F.lit(c)) for c in COMPARED]),
                     lambda x: x.isNotNull())
    kind = (F.when(F.col("k").isNull(), F.lit("only_export")).when(F.col("e").isNull(), F.lit("only_lake"))
            .when(F.size(diffs) > 0, F.lit("differs")))
    empty = F.array().cast("array<string>")
    return (j.select("id", kind.alias("kind"), diffs.alias("d")).where(F.col("kind").isNotNull())
            .select("id", "kind", F.when(F.col("kind") == "differs", F.col("d")).otherwise(empty).alias("columns")))


def insert_rows(spark: SparkSession, folder: str, now: dt.datetime | None = None,
                database: str = "usuario", table: str = "usuario") -> DataFrame:
    """Append accepted exported users to the catalog table, stamped with the load time.

    The clock is injectable (``now``).  Ids already in the table are not
    appended again: they keep their first load time, and a rerun changes
    nothing.  Returns the table's rows of the accepted ids.
    """
    ex = _users_export(spark, folder)
    write_rejects(spark, exports.rejected(ex), "insert_rows")
    stamp = F.lit(now).cast("timestamp_ntz") if now else F.current_timestamp().cast("timestamp_ntz")
    location = f"{shared_dir(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    name = f"{database}.{table}"
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (id string, nome string, sobrenome string, idade int,
                  telefone string, email string, created_at timestamp_ntz, updated_at timestamp_ntz) USING parquet
                  LOCATION '{location}/{table}'""")
    rows = (exports.accepted(ex)
            .select("id", "nome", "sobrenome", int32_from_text(F.col("idade")).alias("idade"), "telefone", "email",
                    stamp.alias("created_at"), stamp.alias("updated_at")))
    fresh = rows.join(spark.table(name).select("id"), "id", "left_anti")
    fresh.write.insertInto(name)
    return spark.table(name).join(rows.select("id"), "id", "left_semi")


def snapshot_then_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of seeding from the earlier export and applying the change log on top."""
    prev = exports.converted(exports.accepted(_users_export(spark, folder, "usuario_prev")), USERS)
    seed = capture.snapshot_changes(prev, USERS)
    log = user_rows(user_changes(spark, folder)).select(*seed.columns)
    won = latest(seed.unionByName(log), ["id"])
    return won.where(F.col("op") != "d")
