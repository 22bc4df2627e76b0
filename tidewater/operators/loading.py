"""Load exported tables under their constraints: a refused row also refuses the rows that refer to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import int32_from_text, strict_timestamp_text
from tidewater.schemas import VARCHAR_LIMIT, TableSpec


def refusals(export: DataFrame, spec: TableSpec, parents: Sequence[tuple[str, DataFrame]] = (),
             allowed: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """The distinct rows of an export with ``reason``: the first constraint that each breaks, or null.

    Reasons, in order: ``primary_key`` (no id, or other rows with the same id),
    ``length``, ``integer``, ``timestamp``, ``allowed_values`` and
    ``foreign_key``.  ``parents`` pairs a referring column with the loaded
    parent ids (column ``parent``).
    """
    rows = export.select(*spec.columns).distinct()
    # Sums before the join, so an id that many rows hold enters it as one row.
    shared = (rows.groupBy(spec.key).agg(F.count("*").alias("n")).where("n > 1").select(spec.key, F.lit(True).alias("_shared")))
    rows = rows.join(shared, spec.key, "left")
    missing = F.lit(False)
    for i, (column, ids) in enumerate(parents):
        rows = rows.join(ids.select(F.col("parent").alias(f"_parent{i}")), F.col(column) == F.col(f"_parent{i}"), "left")
        missing = missing | (F.col(column).isNotNull() & F.col(f"_parent{i}").isNull())

    def broken(columns, ok):
        return F.exists(F.array(*[F.col(c).isNotNull() & ~F.coalesce(ok(F.col(c)), F.lit(False)) for c in columns]), lambda x: x)

    rules = [("primary_key", F.col(spec.key).isNull() | F.col("_shared").isNotNull()),
             ("length", broken(spec.columns, lambda c: F.char_length(c) <= VARCHAR_LIMIT))]
    if spec.int_columns:
        rules.append(("integer", broken(spec.int_columns, lambda c: int32_from_text(c).isNotNull())))
    if spec.ts_columns:
        rules.append(("timestamp", broken(spec.ts_columns, strict_timestamp_text)))
    for column, values in (allowed or {}).items():
        rules.append(("allowed_values", broken([column], lambda c, values=values: c.isin(*values))))
    rules.append(("foreign_key", missing))
    return rows.select(*spec.columns, F.coalesce(*[F.when(rule, F.lit(name)) for name, rule in rules]).alias("reason"))
