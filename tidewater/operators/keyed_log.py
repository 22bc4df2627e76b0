"""State that streams and merges look up by key, as a plain table in buckets.

Finding the stored rows of a small batch should not read every stored key.  Rows
therefore lie in buckets by a hash of their key, and a batch reads only the
buckets of its own keys.

Each write adds a folder, and of rows with the same identity the newest counts:
the one with the greatest ``order``, or the last written.  After ``MERGE_AFTER``
folders the next write holds all rows again, and older folders are no longer
read (a retention job may drop them).  A folder counts once it is complete, and
writing the same rows twice changes nothing.  This assumes one writer.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import latest

BUCKETS = 16
MERGE_AFTER = 50


@dataclass
class KeyedLog:
    path: str
    schema: str                                             # of the rows, as DDL
    keys: list[str]                                         # what rows are looked up by
    identity: list[str] = field(default_factory=list)       # what tells rows apart, if more than the keys
    order: list[str] = field(default_factory=lambda: ["write"])
    buckets: int = BUCKETS

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _folders(self, spark: SparkSession) -> list[str]:
        """The complete folders since the last one that holds all rows, oldest first."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        names = sorted(status.getPath().getParent().getName() for status in found)
        whole = max((i for i, name in enumerate(names) if name.endswith("-all")), default=0)
        return names[whole:]

    def _stored(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], f"{self.schema}, write string, bucket int")
        return (spark.read.schema(f"{self.schema}, write string, bucket int").option("basePath", self.path)
                .parquet(*[f"{self.path}/{name}" for name in folders]))

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest(rows, self.identity or self.keys, self.order).drop("write", "bucket")

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._folders(spark))

    def all(self, spark: SparkSession) -> DataFrame:
        return self._newest(self._stored(spark, self._folders(spark)))

    def add(self, spark: SparkSession, rows: DataFrame) -> None:
        folders = self._folders(spark)
        number = int(folders[-1].removeprefix("write=").split("-")[0]) + 1 if folders else 0
        rows = rows.select(*spark.createDataFrame([], self.schema).columns)
        whole = len(folders) >= MERGE_AFTER or not folders
        if folders and whole:
            known = self._stored(spark, folders).drop("bucket").unionByName(rows.withColumn("write", F.lit("write=~")))
            rows = self._newest(known)
        (rows.withColumn("bucket", self.bucket()).repartition("bucket").write.partitionBy("bucket")
         .parquet(f"{self.path}/write={number:09d}-{uuid.uuid4().hex[:8]}-{'all' if whole else 'new'}"))

    def find(self, spark: SparkSession, keys: DataFrame) -> DataFrame:
        """The rows of the given keys (columns ``keys``), from their own buckets only."""
        keys = keys.select(*self.keys).distinct()
        touched = [r[0] for r in keys.select(self.bucket().alias("b")).distinct().collect()]   # at most all buckets
        held = self._stored(spark, self._folders(spark)).where(F.col("bucket").isin(touched))
        return self._newest(held.join(keys, self.keys, "left_semi"))
