"""A lake table whose readers never miss a day that is being rewritten.

Each day's rows lie in a folder of their own, and Spark's catalog says which.
A write puts the new rows into new folders and then points the catalog at them,
one day after the other.  A reader sees each day as it was or as it is, and one
that has already planned its scan finishes with the old files.

Old folders stay; a retention job may drop those that the catalog no longer
names once no reader can be using them.  The catalog must outlive the session
where the table does: use a shared metastore.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.lake import PARTITION_COLUMNS, LakeTable, path_exists


def _partition(day: int) -> str:
    return f"PARTITION (year={day // 10000}, month={day // 100 % 100}, day={day % 100})"


@dataclass
class SwitchedTable(LakeTable):
    name: str = "usuarios"      # in the catalog, with its database if it has one

    def exists(self, spark: SparkSession) -> bool:
        if spark.catalog.tableExists(self.name):
            return True
        if path_exists(spark, f"{self.path}/days"):
            raise RuntimeError(f"{self.path} holds days, but the catalog does not know {self.name}")
        return False

    def read_all(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def _day_keys(self, spark: SparkSession, path: str) -> set[int]:
        if path != self.path:
            return super()._day_keys(spark, path)
        named = [dict(part.split("=") for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        return {int(p["year"]) * 10000 + int(p["month"]) * 100 + int(p["day"]) for p in named}

    def _write(self, rows: DataFrame, path: str, dynamic: bool) -> None:
        spark = rows.sparkSession
        if not self.exists(spark):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
            spark.sql(f"CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) "
                      f"LOCATION '{self.path}/days'")
        folder = f"{self.path}/days/{uuid.uuid4().hex}"
        super()._write(rows, folder, dynamic=False)
        known = self._day_keys(spark, self.path)
        for day in sorted(self._day_keys(spark, folder)):
            self._switch(spark, day, f"{folder}/year={day // 10000}/month={day // 100 % 100}/day={day % 100}", day in known)

    def _switch(self, spark: SparkSession, day: int, location: str, known: bool) -> None:
        change = f"{_partition(day)} SET LOCATION" if known else f"ADD IF NOT EXISTS {_partition(day)} LOCATION"
        spark.sql(f"ALTER TABLE {self.name} {change} '{location}'")

    def _empty(self, spark: SparkSession, day: int) -> None:
        spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {_partition(day)}")
