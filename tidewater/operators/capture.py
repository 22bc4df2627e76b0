"""Change capture without a database log: snapshot reads, snapshot diffs, envelope encoding.

``snapshot_changes`` emits each row of a table once as an ``r`` change;
``diff`` derives create, update and delete events from two snapshots, joining
only ranges of keys whose digests differ; ``encode`` writes changes as keyed broker
records in the JSON envelope, partitioned by key so all records of a key stay
in order on one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schemas import TableSpec

# Snapshot time used when the caller gives none: 2024-01-01 00:00 UTC, epoch ms.
DEFAULT_SNAPSHOT_MS = 1704067200000


def snapshot_changes(rows: DataFrame, spec: TableSpec, ts_ms: int = DEFAULT_SNAPSHOT_MS, lsn: int = 0) -> DataFrame:
    """Typed rows to snapshot-read changes: the row fields, op 'r', ts_ms, lsn."""
    return rows.select(*spec.columns, F.lit("r").alias("op"), F.lit(ts_ms).cast("bigint").alias("ts_ms"),
                       F.lit(lsn).cast("bigint").alias("lsn"))


# Digest trees: each range of key hashes is split into 2 ** DIGEST_BITS smaller ones, as long as more than
# WORTH_SPLITTING rows lie in ranges that differ and at most MOST_RANGES ranges do, so their list can be broadcast.
DIGEST_BITS = 12
WORTH_SPLITTING = 1_000_000
MOST_RANGES = 50_000


def differing_ranges(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> tuple[int, list[int]]:
    """The ranges of ``id`` hashes in which two tables differ, and how many leading bits name a range.

    Every range has a digest of its rows on each side.  Only digests are
    shuffled.  Ranges that differ are split further, so a few changes in a large
    table are narrowed down to a few rows.
    """
    bits, found = 0, [0]
    while bits < 5 * DIGEST_BITS:
        def digests(rows: DataFrame, sign: int) -> DataFrame:
            content = F.xxhash64("id", *columns)
            return (in_ranges(rows, bits, found).groupBy(_range(bits + DIGEST_BITS).alias("range"))
                    .agg(F.sum(F.lit(sign)).alias("n"), F.count(F.lit(1)).alias("rows"),
                         F.sum(F.lit(sign) * content.cast("decimal(38,0)")).alias("first"),
                         F.sum(F.lit(sign) * F.xxhash64(content, *columns, "id").cast("decimal(38,0)")).alias("second")))
        apart = (digests(old, 1).unionByName(digests(new, -1)).groupBy("range")
                 .agg(*[F.sum(c).alias(c) for c in ("n", "rows", "first", "second")])
                 .where("n <> 0 or first <> 0 or second <> 0").select("range", "rows").limit(MOST_RANGES + 1).collect())
        if len(apart) > MOST_RANGES:
            break
        bits, found = bits + DIGEST_BITS, [r["range"] for r in apart]
        if sum(r["rows"] for r in apart) <= WORTH_SPLITTING:
            break
    return bits, found


def _range(bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("id"), 64 - bits) if bits else F.lit(0).cast("long")


def in_ranges(rows: DataFrame, bits: int, ranges: list[int]) -> DataFrame:
    """The rows whose ``id`` lies in one of the ranges."""
    if not bits:
        return rows
    wanted = rows.sparkSession.createDataFrame([(r,) for r in ranges], "_range long")
    return rows.withColumn("_range", _range(bits)).join(F.broadcast(wanted), "_range", "left_semi").drop("_range")


def diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Events that turn ``old`` into ``new``: id, op (c, u, d) and the changed columns.

    Values compare exactly, with null equal to null.  Identical rows give no event.
    """
    old, new = (rows.select(F.col(key).alias("id"), *columns) for rows in (old, new))
    bits, ranges = differing_ranges(old, new, columns)
    o = in_ranges(old, bits, ranges).select("id", F.struct(*columns).alias("o"))
    n = in_ranges(new, bits, ranges).select("id", F.struct(*columns).alias("n"))
    j = o.join(n, "id", "full_outer")
    changed = F.filter(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in columns]),
                       lambda x: x.isNotNull())
    op = (F.when(F.col("o").isNull(), F.lit("c")).when(F.col("n").isNull(), F.lit("d"))
          .when(F.size(changed) > 0, F.lit("u")))
    empty = F.array().cast("array<string>")
    return (j.select("id", op.alias("op"), changed.alias("_changed")).where(F.col("op").isNotNull())
            .select("id", "op", F.when(F.col("op") == "u", F.col("_changed")).otherwise(empty).alias("changed")))


def apply_diff(old: DataFrame, events: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``old`` with the diff applied: drop deleted and updated keys, then add created and updated rows."""
    gone = events.where(F.col("op").isin("d", "u")).select(F.col("id").alias(key))
    added = new.join(events.where(F.col("op").isin("c", "u")).select(F.col("id").alias(key)), key, "left_semi")
    return old.join(gone, key, "left_anti").unionByName(added)


def encode(changes: DataFrame, spec: TableSpec, partitions: int = 3, version: str = "2.4.2.Final",
           connector: str = "postgresql", keep: Sequence[str] = ()) -> DataFrame:
    """Changes (row fields, op, ts_ms, lsn) to broker records: topic, partition, key, value.

    Every row field is written, nulls included.  ``partition`` is a hash of
    the key, so a key's records share a partition.
    """
    row = F.struct(*[F.col(c) for c in spec.columns])
    null_row = F.lit(None).cast(spec.row)
    is_delete = F.col("op") == "d"
    source = F.struct(
        F.lit(version).alias("version"), F.lit(connector).alias("connector"), F.lit(spec.server).alias("name"),
        F.col("ts_ms").alias("ts_ms"), F.when(F.col("op") == "r", F.lit("true")).otherwise(F.lit("false")).alias("snapshot"),
        F.lit(spec.server).alias("db"), F.lit(None).cast("string").alias("sequence"),
        F.lit(spec.schema).alias("schema"), F.lit(spec.table).alias("table"),
        F.lit(None).cast("bigint").alias("txId"), F.col("lsn").alias("lsn"), F.lit(None).cast("bigint").alias("xmin"))
    payload = F.struct(
        F.when(is_delete, F.struct(F.col(spec.key).alias(spec.key))).alias("before"),
        F.when(is_delete, null_row).otherwise(row).alias("after"),
        source.alias("source"), F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms"),
        F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>").alias("transaction"))
    opts = {"ignoreNullFields": "false"}
    return changes.select(
        F.lit(spec.topic).alias("topic"),
        F.pmod(F.xxhash64(F.col(spec.key)), F.lit(partitions)).cast("int").alias("partition"),
        F.to_json(F.struct(F.col(spec.key).alias(spec.key)), opts).alias("key"),
        F.to_json(F.struct(payload.alias("payload")), opts).alias("value"), *keep)
