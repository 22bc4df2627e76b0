"""Constraint audits of table exports: the rows that break each rule, counted.

The source database enforces primary keys, foreign keys, an allowed-values
check and column types row by row.  Here each rule is a DataFrame job that
returns the violating values with their row counts, so a whole export is
checked in one pass per rule and the result stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import int32_from_text, strict_timestamp_text
from tidewater.schemas import VARCHAR_LIMIT


def primary_key(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Null keys and keys held by more than one row: table_name, id, rows."""
    g = df.groupBy(key).agg(F.count("*").alias("rows"))
    return (g.where(F.col(key).isNull() | (F.col("rows") > 1))
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "rows"))


def foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Non-null references without a parent row: relation, missing_key, rows.

    Rows are counted per reference first, so a hot reference enters the join as one row.
    """
    refs = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_ref")).agg(F.count("*").alias("rows"))
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("_ref")).distinct()
    return (refs.join(keys, "_ref", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("_ref").alias("missing_key"), "rows"))


def allowed_values(df: DataFrame, table_name: str, column: str, allowed: Sequence[str]) -> DataFrame:
    """Values outside ``allowed`` (exact text; null passes): table_name, column_name, value, rows."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(F.col(column).alias("value")).agg(F.count("*").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows"))


def type_violations(df: DataFrame, int_columns: Sequence[str] = (), ts_columns: Sequence[str] = (),
                    limit: int = VARCHAR_LIMIT) -> DataFrame:
    """Per export row, the array ``found`` of its violations (``column_name``, ``rule``, ``value``).

    Rules: ``length`` (over ``limit`` code points, any column), ``integer``
    (not a 32-bit integer after trimming) and ``timestamp`` (not
    ``YYYY-MM-DD HH:MM:SS[.ffffff]``).
    """
    checks = []
    for c in df.columns:
        v = F.col(c)
        checks.append(F.when(v.isNotNull() & (F.char_length(v) > limit),
                             F.struct(F.lit(c).alias("column_name"), F.lit("length").alias("rule"), v.alias("value"))))
        if c in int_columns:
            checks.append(F.when(v.isNotNull() & int32_from_text(v).isNull(),
                                 F.struct(F.lit(c).alias("column_name"), F.lit("integer").alias("rule"),
                                          v.alias("value"))))
        if c in ts_columns:
            checks.append(F.when(v.isNotNull() & ~strict_timestamp_text(v),
                                 F.struct(F.lit(c).alias("column_name"), F.lit("timestamp").alias("rule"),
                                          v.alias("value"))))
    return df.select(F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("found"))


def types(df: DataFrame, table_name: str, int_columns: Sequence[str] = (), ts_columns: Sequence[str] = ()) -> DataFrame:
    """Type and length violations counted per value: table_name, column_name, rule, value, rows."""
    return (type_violations(df, int_columns, ts_columns)
            .select(F.explode("found").alias("v")).select("v.*")
            .groupBy("column_name", "rule", "value").agg(F.count("*").alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "rule", "value", "rows"))


def _rule_is(rule: str):
    return lambda x: x["rule"] == rule


def rows_breaking(df: DataFrame, table_name: str, int_columns: Sequence[str] = (),
                  ts_columns: Sequence[str] = ()) -> DataFrame:
    """Per rule, the number of rows breaking it at least once: table_name, rule, violations."""
    rules = ["length"] + (["integer"] if int_columns else []) + (["timestamp"] if ts_columns else [])
    v = type_violations(df, int_columns, ts_columns)
    counts = v.agg(*[F.count_if(F.exists("found", _rule_is(r))).alias(r) for r in rules])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(r).alias("rule"), F.col(r).alias("violations"))
        for r in rules])).alias("s")).select("s.*")
