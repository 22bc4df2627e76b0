"""Adapters for external systems: database snapshots over JDBC and Hudi table writes.

Both need jars that are not part of stock Spark (a JDBC driver, the Hudi
bundle).  They build the reader or writer options; the jobs themselves work
on any DataFrame, so the rest of the package runs without them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TableSpec


def jdbc_snapshot(spark: SparkSession, url: str, spec: TableSpec, partition_column: str, lower: int, upper: int,
                  partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a source table in ``partitions`` parallel range queries on ``partition_column``.

    The result feeds :func:`tidewater.operators.capture.snapshot_changes`.
    """
    return spark.read.jdbc(url, f"{spec.schema}.{spec.table}", column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties or {})


def hudi_options(spec: TableSpec, table_name: str, operation: str = "upsert") -> dict:
    """Writer options for a Hudi table keyed like the lake table: key, ordering field, day partitions."""
    return {
        "hoodie.table.name": table_name,
        "hoodie.datasource.write.recordkey.field": spec.key,
        "hoodie.datasource.write.partitionpath.field": "year,month,day",
        "hoodie.datasource.write.precombine.field": "ts_ms",
        "hoodie.datasource.write.operation": operation,
        "hoodie.datasource.write.hive_style_partitioning": "true",
    }


def write_hudi(rows: DataFrame, spec: TableSpec, table_name: str, path: str) -> None:
    """Upsert lake-shaped rows into a Hudi table (needs the Hudi bundle on the classpath)."""
    rows.write.format("hudi").options(**hudi_options(spec, table_name)).mode("append").save(path)


def s3a_settings(endpoint: str, path_style: bool = True) -> dict:
    """Session settings for an S3-compatible object store; credentials come from the environment's provider chain."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
