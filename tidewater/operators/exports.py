"""Text exports of the source tables: acceptance, conversion and rejects.

An export row is accepted when its id is not null and every row exported
with that id is an exact copy of it.  Acceptance is one aggregation per id:
``min`` and ``max`` of the whole row agree exactly when all copies are
equal, so an id with many copies costs one partial aggregate per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import int32_from_text, micros_from_text
from tidewater.schemas import TableSpec


def classify(export: DataFrame, key: str = "id") -> DataFrame:
    """One row per distinct id: ``row`` (a struct of the row) and ``reason`` (null when accepted)."""
    cols = export.columns
    row = F.struct(*[F.col(c) for c in cols])
    g = export.groupBy(key).agg(F.min(row).alias("lo"), F.max(row).alias("hi"), F.count("*").alias("copies"))
    reason = (F.when(F.col(key).isNull(), F.lit("null_id"))
              .when(~F.col("lo").eqNullSafe(F.col("hi")), F.lit("conflicting_rows")))
    return g.select(key, F.col("lo").alias("row"), "copies", reason.alias("reason"))


def accepted(export: DataFrame, key: str = "id") -> DataFrame:
    """The accepted export rows, one per id, with the export's columns."""
    return classify(export, key).where(F.col("reason").isNull()).select("row.*")


def rejected(export: DataFrame, key: str = "id") -> DataFrame:
    """Every export row that is not accepted, with the reason."""
    bad = classify(export, key).where(F.col("reason").isNotNull()).select(key, "reason")
    nulls = export.where(F.col(key).isNull()).withColumn("reason", F.lit("null_id"))
    conflicts = export.join(bad.where(F.col("reason") == "conflicting_rows"), key, "left_semi") \
        .withColumn("reason", F.lit("conflicting_rows"))
    return nulls.unionByName(conflicts)


def converted(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Export text to the row types: INT columns and timestamp columns (epoch microseconds)."""
    out: list[Column] = []
    for f in spec.row.fields:
        c = F.col(f.name)
        if f.name in spec.int_columns:
            c = int32_from_text(c)
        elif f.name in spec.ts_columns:
            c = micros_from_text(c)
        out.append(c.alias(f.name))
    return rows.select(*out)
