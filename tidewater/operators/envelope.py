"""Decode broker records into typed change events, with a reason for each reject.

One JSON parse per record serves everything downstream: the record's topic
picks the table schema, and the parse yields the payload (or the bare-payload
members), plus the corrupt-record text when the value is broken or a declared
field has another JSON type.

A record is valid when its value is one JSON object with a ``payload`` object,
``op`` is one of r, c, u, d, every declared row-image field has its declared
JSON type, and the key (``after.id``, or ``before.id`` for a delete) is not
null.  Unknown members are ignored, and a source position of the wrong type
reads as null.  Tombstones (null values) are neither
valid nor rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import epoch_seconds, ms_date, utf8_text
from tidewater.schemas import ALL_TABLES, ANY_TABLE, OPS, USERS, TableSpec, envelope_schema

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

# Reject reasons, in the order they are tested.
REASONS = ("not_json", "no_envelope", "bad_op", "type_mismatch", "null_key")


def _parsed(spec: TableSpec) -> str:
    return f"_env_{spec.schema}_{spec.table}"


def _pick(specs: Sequence[TableSpec], path: str) -> Column:
    """The same member of whichever table's parse applied to this record."""
    path = path if path == "_corrupt" else f"value.{path}"
    cols = [F.col(f"{_parsed(s)}.{path}") for s in specs]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def _applies(spec: TableSpec) -> Column:
    return F.col("source_table").isNull() if spec is ANY_TABLE else F.col("topic") == spec.topic


def enclosed(text: Column) -> Column:
    """The value as a member of an object: trailing text then breaks the parse."""
    return F.concat(F.lit('{"value":'), text, F.lit("}"))


def _text(variant: str) -> Column:
    """A text field of a parsed image (see :func:`envelope_schema`) as text."""
    return F.try_variant_get(F.col(variant), "$", "string")


def image(spec: TableSpec, path: str) -> Column:
    """The row image at ``path`` of a parsed record, with the table's declared types."""
    at = f"{_parsed(spec)}.value.{path}"
    fields = [(_text(f"{at}.{f.name}") if isinstance(f.dataType, T.StringType) else F.col(f"{at}.{f.name}")).alias(f.name)
              for f in spec.row.fields]
    return F.when(F.col(at).isNotNull(), F.struct(*fields))


def row_key(spec: TableSpec, path: str) -> Column:
    """The key in the row image at ``path`` of a parsed record."""
    return _text(f"{_parsed(spec)}.value.{path}.{spec.key}")


def _mistyped_number(spec: TableSpec) -> Column:
    """Whether a declared number of a row image has another JSON type, or does not fit.

    The typed parse only tells that something in the record did not fit, so the
    images are read once more.  Callers ask this only of such records.
    """
    def wrong(image: Column) -> Column:
        out = F.lit(False)
        for f in spec.row.fields:
            if not isinstance(f.dataType, T.StringType):
                kind = F.schema_of_variant(F.try_variant_get(image, f"$.{f.name}", "variant"))
                fits = F.try_variant_get(image, f"$.{f.name}", f.dataType.simpleString()).isNotNull()
                out = out | F.coalesce((kind != "VOID") & ~((kind == "BIGINT") & fits), F.lit(False))
        return out

    images = "before variant, after variant"
    j = F.from_json("value_text", f"payload struct<{images}>, {images}")
    return F.exists(F.transform(F.array(j), lambda v: F.exists(
        F.array(v["payload"]["before"], v["payload"]["after"], v["before"], v["after"]), wrong)), lambda x: x)


def _mistyped_text(spec: TableSpec, path: str) -> Column:
    """Whether a declared text field of a row image at ``path`` is something else than text or null."""
    texts = [F.col(f"{_parsed(spec)}.value.{path}{side}.{f.name}") for side in ("before", "after")
             for f in spec.row.fields if isinstance(f.dataType, T.StringType)]
    return F.exists(F.array(*texts), lambda v: F.coalesce(~F.schema_of_variant(v).isin("STRING", "VOID"), F.lit(False)))


def type_mismatch(specs: Sequence[TableSpec], path: str = "payload.") -> Column:
    """Whether a parsed record holds a row-image field of the wrong JSON type; ``path`` is empty for bare payloads."""
    out = F.lit(False)
    for s in specs:
        if s is not ANY_TABLE:
            number = F.when(F.col(f"{_parsed(s)}._corrupt").isNotNull(), _mistyped_number(s)).otherwise(False)
            out = F.when(_applies(s), _mistyped_text(s, path) | number).otherwise(out)
    return out


def parse_records(records: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES) -> DataFrame:
    """Add ``value_text``, ``source_table`` and one parsed-envelope column per table.

    Only the branch for the record's own topic runs, so each value is parsed once.
    Records of other topics get a null ``source_table``; they are parsed only
    where ``ANY_TABLE`` is among the specs.
    """
    specs = list(specs)
    table = None
    for s in specs:
        if s is ANY_TABLE:
            continue
        table = F.when(F.col("topic") == s.topic, F.lit(s.name)) if table is None \
            else table.when(F.col("topic") == s.topic, F.lit(s.name))
    df = records.withColumn("value_text", utf8_text(F.col("value"))).withColumn("source_table", table)
    parsed = [F.when(_applies(s), F.from_json(enclosed(F.col("value_text")), envelope_schema(s), PARSE_OPTIONS))
              .alias(_parsed(s)) for s in specs]
    # A generator fences the parse: filters on decoded fields cannot be pushed
    # below it, so Catalyst never copies the JSON parse into a filter.
    fenced = F.inline(F.array(F.struct(*parsed)))
    return df.select(*[c for c in df.columns], fenced)


def decode_changes(records: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES,
                   images: bool = True) -> DataFrame:
    """Typed change events with validity; one output row per input row.

    Columns: the record columns, ``value_text``, ``source_table``, ``op``,
    ``ts_ms``, ``lsn``, ``source_ts_ms``, ``tx_id``, ``snapshot``,
    ``source_schema``, ``source_name``, ``before_id``, ``id`` (the key),
    ``bare`` (a bare payload), ``reason`` (null when valid) and, with
    ``images``, ``after_<table>`` for each spec (the typed after image; null
    for deletes).
    """
    specs = list(specs)
    df = parse_records(records, specs)
    op = _pick(specs, "payload.op")
    before_id = F.coalesce(*[row_key(s, "payload.before") for s in specs])
    key = F.when(op == "d", before_id).otherwise(F.coalesce(*[row_key(s, "payload.after") for s in specs]))
    has_payload = reduce(lambda a, b: a | b,
                         [F.col(f"{_parsed(s)}.value.payload").isNotNull() for s in specs])
    corrupt = _pick(specs, "_corrupt")
    bare = (~has_payload) & _pick(specs, "op").isNotNull()
    # Broken text parses to all nulls; only those rows pay for a second look.
    not_json = (F.json_object_keys(F.col("value_text")).isNull()
                | F.json_object_keys(enclosed(F.col("value_text"))).isNull())
    no_object = ~has_payload & corrupt.isNotNull() & ~bare
    reason = (F.when(F.col("value").isNull(), F.lit(None))
              .when(no_object & not_json, F.lit("not_json"))
              .when(~has_payload, F.lit("no_envelope"))
              .when(op.isNull() | ~op.isin(*OPS), F.lit("bad_op"))
              .when(type_mismatch(specs), F.lit("type_mismatch"))
              .when(key.isNull(), F.lit("null_key")))
    out = [c for c in records.columns] + ["value_text", "source_table"]
    cols = [F.col(c) for c in out] + [
        op.alias("op"),
        _pick(specs, "payload.ts_ms").alias("ts_ms"),
        _pick(specs, "payload.source.lsn").alias("lsn"),
        _pick(specs, "payload.source.ts_ms").alias("source_ts_ms"),
        _pick(specs, "payload.source.txId").alias("tx_id"),
        _pick(specs, "payload.source.snapshot").alias("snapshot"),
        _pick(specs, "payload.source.schema").alias("source_schema"),
        _pick(specs, "payload.source.table").alias("source_name"),
        F.when(op == "d", before_id).alias("before_id"),
        key.alias("id"),
        bare.alias("bare"),
        reason.alias("reason"),
    ]
    if images:
        cols += [F.when(op != "d", image(s, "payload.after")).alias(f"after_{s.table}")
                 for s in specs]
    return df.select(*cols)


def valid_changes(records: DataFrame, specs: Sequence[TableSpec] = ALL_TABLES,
                  images: bool = True) -> DataFrame:
    """Only the valid change events (see :func:`decode_changes`)."""
    valid = decode_changes(records, specs, images).where(F.col("value").isNotNull() & F.col("reason").isNull())
    # Known by now; without this, the reason would be worked out again for every column list.
    return valid.withColumn("reason", F.lit(None).cast("string"))


def rejects(records: DataFrame, specs: Sequence[TableSpec] = (*ALL_TABLES, ANY_TABLE)) -> DataFrame:
    """Records that cannot be decoded, with the first reason that applies; tombstones excluded.

    Records of topics without a declared table are held to the envelope and key only.
    """
    return (decode_changes(records, specs, images=False)
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", "value_text"))


def lake_columns(changes: DataFrame, spec: TableSpec = USERS, extra: Sequence[str] = ()) -> DataFrame:
    """The lake row: row fields, op, ts_ms, lsn, ts_unix and the UTC year, month, day (then ``extra``)."""
    img = f"after_{spec.table}"
    d = ms_date(F.col("ts_ms"))
    return changes.select(
        F.col("id").alias(spec.key),
        *[F.col(f"{img}.{c}").alias(c) for c in spec.columns if c != spec.key],
        "op", "ts_ms", "lsn",
        epoch_seconds(F.col("ts_ms")).alias("ts_unix"),
        F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"), *extra)


def change_identity() -> list[str]:
    """Columns that identify one change: repeated deliveries share them."""
    return ["source_table", "id", "ts_ms", "lsn", "op"]
