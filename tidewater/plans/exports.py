"""Jobs over the table exports: constraint audits, purchase reports and contacts.

Every job takes ``(spark, folder)``; ``folder`` holds the exports
``usuario``, ``endereco``, ``compras`` and ``pagamento`` as Parquet tables
whose columns are all text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import money_from_text
from tidewater.operators import audit
from tidewater.operators.exports import converted
from tidewater.operators.loading import refusals
from tidewater.schemas import ALL_TABLES, EXPORT_NAMES, FOREIGN_KEYS, PAYMENT_STATUSES, PAYMENTS
from tidewater.session import run_dir, use_utc
from tidewater.sources.tables import read_table


def _exports(spark: SparkSession, folder: str) -> dict:
    use_utc(spark)
    return {s: read_table(spark, folder, EXPORT_NAMES[s]) for s in ALL_TABLES}


def audit_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Null ids and ids held by more than one row, in each of the four exports."""
    ex = _exports(spark, folder)
    parts = [audit.primary_key(ex[s], EXPORT_NAMES[s], s.key) for s in ALL_TABLES]
    return _union(parts)


def audit_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows referring to a parent id that no parent row has; null references pass."""
    ex = _exports(spark, folder)
    parts = [audit.foreign_key(ex[child], col, ex[parent], parent.key, f"{EXPORT_NAMES[child]}.{col}")
             for child, col, parent in FOREIGN_KEYS]
    return _union(parts)


def audit_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Payment statuses outside the allowed set (compared exactly; null passes)."""
    ex = _exports(spark, folder)
    return audit.allowed_values(ex[PAYMENTS], EXPORT_NAMES[PAYMENTS], "status", PAYMENT_STATUSES)


def audit_types(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long text, non-integers and malformed timestamps in the exports."""
    ex = _exports(spark, folder)
    return _union([audit.types(ex[s], EXPORT_NAMES[s], s.int_columns, s.ts_columns) for s in ALL_TABLES])


# Rules that apply to each export, in report order.
SUMMARY_RULES = [(EXPORT_NAMES[s], r) for s in ALL_TABLES for r in
                 (["primary_key", "length"]
                  + (["foreign_key"] if any(c is s for c, _, _ in FOREIGN_KEYS) else [])
                  + (["allowed_values"] if s is PAYMENTS else [])
                  + (["integer"] if s.int_columns else [])
                  + (["timestamp"] if s.ts_columns else []))]


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Violating-row counts per export and rule, zero where clean."""
    ex = _exports(spark, folder)
    counts = [audit.primary_key(ex[s], EXPORT_NAMES[s], s.key)
              .groupBy("table_name").agg(F.sum("rows").alias("violations"))
              .select("table_name", F.lit("primary_key").alias("rule"), "violations") for s in ALL_TABLES]
    for child, col, parent in FOREIGN_KEYS:
        fk = audit.foreign_key(ex[child], col, ex[parent], parent.key, EXPORT_NAMES[child])
        counts.append(fk.groupBy(F.col("relation").alias("table_name")).agg(F.sum("rows").alias("violations"))
                      .select("table_name", F.lit("foreign_key").alias("rule"), "violations"))
    av = audit.allowed_values(ex[PAYMENTS], EXPORT_NAMES[PAYMENTS], "status", PAYMENT_STATUSES)
    counts.append(av.groupBy("table_name").agg(F.sum("rows").alias("violations"))
                  .select("table_name", F.lit("allowed_values").alias("rule"), "violations"))
    counts += [audit.rows_breaking(ex[s], EXPORT_NAMES[s], s.int_columns, s.ts_columns) for s in ALL_TABLES]
    found = _union(counts)
    rules = spark.createDataFrame(SUMMARY_RULES, "table_name string, rule string")
    return (rules.join(found, ["table_name", "rule"], "left")
            .select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")))


def payment_orphan_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose purchase is missing, or whose purchase's user is missing."""
    ex = _exports(spark, folder)
    pag, com, usu = (ex[s] for s in (PAYMENTS, ALL_TABLES[2], ALL_TABLES[0]))
    pairs = (pag.where(F.col("id").isNotNull() & F.col("compra_id").isNotNull())
             .select(F.col("id").alias("payment_id"), "compra_id").distinct())
    purchases = com.where(F.col("id").isNotNull()).select(F.col("id").alias("compra_id"), "usuario_id")
    no_purchase = (pairs.join(purchases.select("compra_id").distinct(), "compra_id", "left_anti")
                   .select("payment_id", "compra_id", F.lit(None).cast("string").alias("usuario_id"),
                           F.lit("purchase_missing").alias("break")))
    users = usu.where(F.col("id").isNotNull()).select(F.col("id").alias("usuario_id")).distinct()
    lost_user = (purchases.where(F.col("usuario_id").isNotNull()).join(users, "usuario_id", "left_anti")
                 .groupBy("compra_id").agg(F.min("usuario_id").alias("usuario_id")))
    no_user = (pairs.join(lost_user, "compra_id")
               .select("payment_id", "compra_id", "usuario_id", F.lit("user_missing").alias("break")))
    return no_purchase.unionByName(no_user)


def purchase_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with its payment count, whether any is paid, and the statuses seen."""
    ex = _exports(spark, folder)
    pays = (ex[PAYMENTS].distinct().groupBy("compra_id")
            .agg(F.count("*").alias("payments"), F.bool_or(F.col("status") == "Pago").alias("paid"),
                 F.array_sort(F.collect_set("status")).alias("statuses")))
    ids = ex[ALL_TABLES[2]].where(F.col("id").isNotNull()).select(F.col("id").alias("compra_id")).distinct()
    return (ids.join(pays, "compra_id", "left")
            .select("compra_id", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("paid", F.lit(False)).alias("paid"),
                    F.coalesce("statuses", F.array().cast("array<string>")).alias("statuses")))


def purchase_totals_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count and total value per user; money text that cannot be read is counted apart."""
    ex = _exports(spark, folder)
    rows = ex[ALL_TABLES[2]].distinct().withColumn("amount", money_from_text(F.col("valor")))
    return (rows.groupBy("usuario_id")
            .agg(F.count("*").alias("purchases"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast(T.DecimalType(18, 2)).alias("total"),
                 F.count_if(F.col("amount").isNull()).alias("unreadable")))


def shared_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Phone numbers and e-mail addresses used by more than one user."""
    ex = _exports(spark, folder)
    u = ex[ALL_TABLES[0]].where(F.col("id").isNotNull())
    contacts = u.select(F.explode(F.array(
        F.struct(F.lit("telefone").alias("kind"), F.col("telefone").alias("value"), F.col("id").alias("id")),
        F.struct(F.lit("email").alias("kind"), F.lower(F.trim(F.col("email"))).alias("value"), F.col("id").alias("id"))
    )).alias("c")).select("c.*").where(F.col("value").isNotNull()).distinct()
    return (contacts.groupBy("kind", "value")
            .agg(F.count("*").alias("users"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("users") >= 2))


def _union(parts: list) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the four exports into typed tables below ``root``, parents first, and say which rows were refused.

    ``root/<table>`` holds the loaded rows and ``root/refused/<table>`` the
    others, as exported, with the reason.  Loading the same exports again
    leaves the same tables.
    """
    verdicts, loaded = [], {}
    for spec, export in _exports(spark, folder).items():
        name = EXPORT_NAMES[spec]
        parents = [(column, loaded[parent]) for child, column, parent in FOREIGN_KEYS if child is spec]
        allowed = {"status": PAYMENT_STATUSES} if spec is PAYMENTS else {}
        path = f"{root}/verdicts/{name}"
        refusals(export, spec, parents, allowed).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path)
        converted(rows.where("reason is null"), spec).write.mode("overwrite").parquet(f"{root}/{name}")
        rows.where("reason is not null").write.mode("overwrite").parquet(f"{root}/refused/{name}")
        loaded[spec] = rows.where("reason is null").select(F.col(spec.key).alias("parent"))
        verdicts.append(rows.select(F.lit(name).alias("table_name"), F.array(*spec.columns).alias("row_values"), "reason"))
    return _union(verdicts)


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct exported row, and why it was refused where it was not loaded."""
    return load_tables(spark, folder, run_dir(spark, "load_source_tables"))
