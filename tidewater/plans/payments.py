"""Purchases that expired unpaid, watched while purchases and payments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import envelope as env
from tidewater.operators.keyed_log import KeyedLog
from tidewater.schemas import PAYMENTS, PURCHASES
from tidewater.session import run_dir, use_utc
from tidewater.sources.tables import FILES_PER_TRIGGER, stream_change_log, table_path
from tidewater.streaming import cdc
from tidewater.streaming.versions import newer_versions, start_with_state

FACT = ("kind string, purchase string, rank bigint, lsn bigint, op string, usuario_id string, valor string, "
        "expira_em bigint")
# The latest time seen in payments is kept in this many parts, so that no task sees all of them.
CLOCK_PARTS = 64


def payment_facts(changes: DataFrame) -> DataFrame:
    """What each change says, as rows of which the greatest ``rank`` per kind and purchase counts.

    ``purchase`` is a version of the purchase, ``paid`` a payment (ranked so that
    the earliest counts), and ``clock`` the time that payments had reached.  A
    version of a purchase tells its time itself.
    """
    bought, paid = F.col("after_compras"), F.col("after_pagamento")
    is_purchase = F.col("source_table") == PURCHASES.name
    none = F.lit(None).cast("string")

    def fact(kind: str, purchase, rank, **values):
        return F.struct(F.lit(kind).alias("kind"), purchase.alias("purchase"), rank.alias("rank"), F.col("lsn"), F.col("op"),
                        *[values.get(c, none).alias(c) for c in ("usuario_id", "valor")],
                        values.get("expira_em", F.lit(None).cast("bigint")).alias("expira_em"))

    version = F.when(is_purchase, fact("purchase", F.col("id"), F.col("ts_ms"), usuario_id=bought["usuario_id"],
                                       valor=bought["valor"], expira_em=bought["expira_em"]))
    payment = F.when(~is_purchase & (paid["status"] == "Pago") & paid["compra_id"].isNotNull() & F.col("ts_ms").isNotNull(),
                     fact("paid", paid["compra_id"], -F.col("ts_ms")))
    part = F.pmod(F.xxhash64("id"), F.lit(CLOCK_PARTS)).cast("string")
    clock = F.when(~is_purchase & F.col("ts_ms").isNotNull(), fact("clock", part, F.col("ts_ms")))
    return changes.select(F.inline(F.array_compact(F.array(version, payment, clock))))


def watch_payments(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_TRIGGER) -> KeyedLog:
    """Follow a folder of record files until they are consumed; returns the facts known so far.

    Running again with the same ``root`` resumes after the last committed batch.
    """
    use_utc(spark)
    facts = KeyedLog(f"{root}/facts", FACT, ["kind", "purchase"], order=["rank", "lsn"])
    tables = [PURCHASES, PAYMENTS]
    records = stream_change_log(spark, source, *tables, max_files_per_trigger=files_per_batch)
    news = newer_versions(payment_facts(env.valid_changes(records, tables)), ["kind", "purchase"], ["rank", "lsn"])
    cdc.run_until_caught_up(start_with_state(
        news.writeStream.foreachBatch(lambda batch, _: facts.add(batch.sparkSession, batch))
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)), True)
    return facts


def expired_unpaid(facts: DataFrame) -> DataFrame:
    """Purchases whose time ran out, by the source's own clock, before any payment was made."""
    now = facts.where("kind IN ('clock', 'purchase')").agg(F.max("rank")).first()[0]
    paid = facts.where("kind = 'paid'").select("purchase", (-F.col("rank")).alias("paid_late_ms"))
    expired = facts.where("kind = 'purchase' AND op <> 'd'").where(F.col("expira_em") < F.lit(now).cast("bigint") * 1000)
    return (expired.join(paid, "purchase", "left")
            .where(F.col("paid_late_ms").isNull() | (F.col("paid_late_ms") * 1000 > F.col("expira_em")))
            .select(F.col("purchase").alias("id"), "usuario_id", "valor", "expira_em", "paid_late_ms"))


def unpaid_purchases_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases that expired without a payment in time, from the change log read as a stream."""
    return expired_unpaid(watch_payments(spark, table_path(folder, "change_log"), run_dir(spark, "payments")).all(spark))
