"""A keyed, date-partitioned lake table on plain Parquet.

Rows are partitioned by ``year/month/day`` of their change time.  A batch is
merged into only the partitions it touches:

1. reduce the batch to one change per identity (the key, or the key plus the
   day with ``scope="partition"``), greatest ``(ts_ms, lsn)`` winning;
2. find the touched partitions: the batch's own, plus (with global scope) the
   partitions that already hold one of the batch's keys, from a bucketed table
   of keys and days (:mod:`tidewater.operators.keyed_log`);
3. merge the stored rows of those partitions with the batch:
   ``order="event"`` keeps the greatest ``(ts_ms, lsn)`` per identity (stored
   deletion markers take part, so an older change cannot revive a deleted
   key); ``order="arrival"`` lets the batch replace stored rows;
4. stage the merged rows below ``_pending`` in the table's folder, overwrite
   the touched partitions from there (dynamic partition overwrite), empty the
   touched partitions left without rows, and drop the staged copy.

A job that dies inside step 4 leaves its complete staged copy behind, and the
next write finishes that replacement first, so no stored row is lost.

Merging is deterministic, so applying a batch again -- a replay after a
failure between the write and the stream's commit -- leaves the table as it
was.  Deletes are stored as marker rows (``op = 'd'``, other fields null) and
hidden by :meth:`LakeTable.read`.  This assumes one writer per table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.keyed_log import KeyedLog
from tidewater.operators.merge import latest
from tidewater.schemas import USERS, TableSpec

PARTITION_COLUMNS = ("year", "month", "day")


def _day_key() -> F.Column:
    return F.col("year") * 10000 + F.col("month") * 100 + F.col("day")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staged copy that the calling write made itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass
class LakeTable:
    path: str
    spec: TableSpec = USERS
    scope: str = "global"      # "global": one row per key; "partition": one per key and day
    order: str = "event"       # "event": newest change wins; "arrival": later batch wins
    deletes: str = "apply"     # "apply": keep markers; "ignore": deletes never reach the table

    def __post_init__(self):
        if self.deletes == "apply" and self.scope != "global":
            raise ValueError("applying deletes needs scope='global': a delete must reach every partition of its key")

    @property
    def identity(self) -> list[str]:
        return [self.spec.key] + (list(PARTITION_COLUMNS) if self.scope == "partition" else [])

    @property
    def key_days(self) -> KeyedLog:
        """The day that holds each key's row."""
        return KeyedLog(f"{self.path}/_keys", "key string, day int", ["key"])

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(F.col(self.spec.key).alias("key"), _day_key().alias("day"))

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Stored rows including deletion markers."""
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)

    def read(self, spark: SparkSession, year: int | None = None, month: int | None = None,
             day: int | None = None) -> DataFrame:
        """Visible rows, optionally of one year, month or day only (partition pruning)."""
        df = self.read_all(spark)
        for c, v in (("year", year), ("month", month), ("day", day)):
            if v is not None:
                df = df.where(F.col(c) == F.lit(v))
        return df.where(F.col("op") != "d").select(*self.columns)

    @property
    def columns(self) -> list[str]:
        return self.spec.columns + ["op", "ts_ms", "lsn", "ts_unix"] + list(PARTITION_COLUMNS)

    @property
    def schema(self) -> T.StructType:
        extra = [T.StructField("op", T.StringType()), T.StructField("ts_ms", T.LongType()),
                 T.StructField("lsn", T.LongType()), T.StructField("ts_unix", T.DoubleType())]
        parts = [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
        return T.StructType(list(self.spec.row.fields) + extra + parts)

    def _write(self, rows: DataFrame, path: str, dynamic: bool) -> None:
        # Rebalance on the partition columns: one file per partition where it is
        # small, and adaptive execution splits a partition that is large.
        w = rows.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite")
        if dynamic:
            w = w.option("partitionOverwriteMode", "dynamic")
        w.partitionBy(*PARTITION_COLUMNS).parquet(path)

    def _day_keys(self, spark: SparkSession, path: str) -> set[int]:
        """Partitions present under ``path``, from the folder names (no data is read)."""
        fs, root = _fs(spark, path)
        keys = set()
        if not fs.exists(root):
            return keys
        for y in fs.listStatus(root):
            if not y.isDirectory() or not y.getPath().getName().startswith("year="):
                continue
            for m in fs.listStatus(y.getPath()):
                for d in fs.listStatus(m.getPath()):
                    parts = [int(x.split("=")[1]) for x in
                             (y.getPath().getName(), m.getPath().getName(), d.getPath().getName())]
                    keys.add(parts[0] * 10000 + parts[1] * 100 + parts[2])
        return keys

    def apply(self, spark: SparkSession, batch: DataFrame, batch_id: int | str | None = None,
              arrival: str | None = None) -> list[int]:
        """Merge lake-shaped rows into the table; returns the touched day keys (yyyymmdd).

        ``arrival`` names a column that orders sub-batches inside ``batch``
        (for example the delivery day).  With ``order="arrival"`` a row of a
        later sub-batch outranks any earlier one, so one call gives the table
        that applying the sub-batches one by one would give.
        """
        rows = batch.select(*self.columns, *([arrival] if arrival else []))
        if self.deletes == "ignore":
            rows = rows.where(F.col("op") != "d")
        order = ([arrival] if arrival and self.order == "arrival" else []) + ["ts_ms", "lsn"]
        rows = latest(rows, self.identity, order).select(*self.columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.recover(spark)
            if not self.exists(spark):
                self._write(rows, self.path, dynamic=True)
                if self.scope == "global":
                    self.key_days.add(spark, self._placed(rows))
                return sorted(self._day_keys(spark, self.path))
            stored = self.read_all(spark)
            days = rows.select(_day_key().alias("k"))
            if self.scope == "global":
                if not self.key_days.exists(spark):      # a table written before it had one
                    self.key_days.add(spark, self._placed(stored))
                holders = self.key_days.find(spark, rows.select(F.col(self.spec.key).alias("key")))
                days = days.unionByName(holders.select(F.col("day").alias("k")))
            # One entry per calendar day: bounded by the calendar, not by the data.
            touched = sorted(r[0] for r in days.distinct().collect())
            if not touched:
                return []
            old = stored.where(_day_key().isin(touched)).select(*self.columns)
            if self.order == "event":
                merged = latest(old.unionByName(rows), self.identity)
            else:
                merged = old.join(rows.select(*self.identity), self.identity, "left_anti").unionByName(rows)
            pending = self._stage(spark, merged, touched)
            if self.scope == "global":
                # Before the rows move: should the job die in between, recovery moves them.
                changed = spark.read.schema(self.schema).parquet(f"{pending}/rows").join(rows.select(self.spec.key), self.spec.key, "left_semi")
                self.key_days.add(spark, self._placed(changed))
            self._replace(spark, pending)
            _remove_own(spark, pending)
            return touched
        finally:
            rows.unpersist()

    def _stage(self, spark: SparkSession, rows: DataFrame, touched: list[int]) -> str:
        """Write the new contents of the ``touched`` days aside; complete once ``rows/_SUCCESS`` exists."""
        pending = f"{self.path}/_pending/{uuid.uuid4().hex}"
        spark.createDataFrame([(k,) for k in touched], "k int").coalesce(1).write.parquet(f"{pending}/days")
        rows.write.parquet(f"{pending}/rows")
        return pending

    def _replace(self, spark: SparkSession, pending: str) -> None:
        """Put a staged copy in place of the stored days; doing it twice gives the same table."""
        staged = spark.read.schema(self.schema).parquet(f"{pending}/rows")
        touched = {r[0] for r in spark.read.parquet(f"{pending}/days").collect()}
        kept = {r[0] for r in staged.select(_day_key()).distinct().collect()}
        if kept:
            self._write(staged, self.path, dynamic=True)
        for k in sorted(touched - kept):
            self._empty(spark, k)

    def _empty(self, spark: SparkSession, day: int) -> None:
        """Leave a stored day without rows."""
        stored = T.StructType([f for f in self.schema.fields if f.name not in PARTITION_COLUMNS])
        (spark.createDataFrame([], stored).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path}/year={day // 10000}/month={day // 100 % 100}/day={day % 100}"))

    def erase(self, spark: SparkSession, keys: DataFrame) -> list[int]:
        """Turn the rows of ``keys`` (column ``key``) into deletion markers without data; returns the rewritten days.

        The markers keep the change's position, so a late older change cannot bring the row back.
        """
        if self.scope != "global":
            raise ValueError("erasing needs scope='global': only then are deletion markers kept")
        self.recover(spark)
        keys = keys.select("key").distinct()
        # One entry per calendar day: bounded by the calendar, not by the data.
        days = sorted(r[0] for r in self.key_days.find(spark, keys).select("day").distinct().collect())
        if not days:
            return []
        gone = F.col("_gone").isNotNull()
        data = [c for c in self.spec.columns if c != self.spec.key]
        stored = (self.read_all(spark).where(_day_key().isin(days))
                  .join(keys.select(F.col("key").alias("_gone")), F.col(self.spec.key) == F.col("_gone"), "left")
                  .withColumns({c: F.when(~gone, F.col(c)) for c in data})
                  .withColumn("op", F.when(gone, F.lit("d")).otherwise(F.col("op"))).select(*self.columns))
        pending = self._stage(spark, stored, days)
        self._replace(spark, pending)
        _remove_own(spark, pending)
        return days

    def recover(self, spark: SparkSession) -> int:
        """Finish replacements that an earlier write staged but did not complete; returns their number."""
        fs, root = _fs(spark, f"{self.path}/_pending")
        if not fs.exists(root):
            return 0
        finished = 0
        for entry in fs.listStatus(root):
            pending = entry.getPath().toString()
            if path_exists(spark, f"{pending}/rows/_SUCCESS") and not path_exists(spark, f"{pending}/done"):
                if self.scope == "global":
                    self.key_days.add(spark, self._placed(spark.read.schema(self.schema).parquet(f"{pending}/rows")))
                self._replace(spark, pending)
                fs.create(_fs(spark, f"{pending}/done")[1]).close()
                finished += 1
        return finished

    def files(self, spark: SparkSession) -> DataFrame:
        """Per partition: visible ``rows``, and number and total size of the ``files`` that hold its rows."""
        per_file = (self.read_all(spark)
                    .select(*PARTITION_COLUMNS, "op", F.col("_metadata.file_path").alias("f"),
                            F.col("_metadata.file_size").alias("size"))
                    .groupBy(*PARTITION_COLUMNS, "f", "size").agg(F.count_if(F.col("op") != "d").alias("n")))
        return per_file.groupBy(*PARTITION_COLUMNS).agg(
            F.sum("n").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))

    def compact(self, spark: SparkSession, file_bytes: int = 128 * 1024 * 1024) -> list[int]:
        """Merge small files: a day of up to ``file_bytes`` ends as one file, a larger one as files of that size.

        Only days with more files than that are rewritten; returns their keys
        (yyyymmdd).  The staged copy must hold the same rows as the stored days
        before it takes their place.
        """
        self.recover(spark)
        wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(file_bytes))).cast("int")
        # One entry per calendar day: bounded by the calendar, not by the data.
        slices = {r["k"]: r["n"] for r in self.files(spark).where(F.col("files") > wanted)
                  .select(_day_key().alias("k"), wanted.alias("n")).collect()}
        if not slices:
            return []
        stored = self.read_all(spark).where(_day_key().isin(list(slices))).select(*self.columns)
        pending = self._stage(spark, stored, sorted(slices))
        staged = spark.read.schema(self.schema).parquet(f"{pending}/rows")

        def digest(rows: DataFrame):
            return rows.agg(F.count("*"), F.sum(F.xxhash64(*self.columns).cast("decimal(38,0)"))).first()

        if digest(stored) != digest(staged):
            _remove_own(spark, pending)
            raise RuntimeError(f"the compacted copy of {self.path} differs from the stored rows; nothing was replaced")
        self._replace(spark, pending)
        _remove_own(spark, pending)
        return sorted(slices)

    def partition_counts(self, spark: SparkSession) -> DataFrame:
        """Visible rows per partition; partitions holding only markers are absent."""
        return self.read(spark).groupBy(*PARTITION_COLUMNS).agg(F.count("*").alias("rows"))
