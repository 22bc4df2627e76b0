"""Batch and streaming readers for the tables a job works on.

A job takes a folder that holds one Parquet table per name
(``<folder>/<name>.parquet``), so the same code runs on a laptop copy and on a
cluster folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import RECORD_SCHEMA, TableSpec

# Files of a backlog that one micro-batch reads: some gigabytes at usual file sizes.
FILES_PER_TRIGGER = 64


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in ``folder``, in any store that Spark reads."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, "*"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(status.getPath().getName().removesuffix(".parquet") for status in found)


def read_change_log(spark: SparkSession, folder: str, *specs: TableSpec, name: str = "change_log") -> DataFrame:
    """The broker records; with specs, only their topics (the filter reaches the scan)."""
    df = spark.read.schema(RECORD_SCHEMA).parquet(table_path(folder, name))
    if specs:
        df = df.where(F.col("topic").isin(*[s.topic for s in specs]))
    return df


def stream_change_log(spark: SparkSession, path: str, *specs: TableSpec,
                      max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The broker records as a stream of Parquet files with the record schema.

    ``path`` is a folder that receives record files, or a single file.  Every
    file already there is read (the earliest position); files that vanish are
    skipped instead of failing the query.  A backlog is read in batches of
    ``max_files_per_trigger`` files.
    """
    r = (spark.readStream.schema(RECORD_SCHEMA).option("ignoreMissingFiles", "true")
         .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        r = r.option("pathGlobFilter", fs_path.getName())
        path = fs_path.getParent().toString()
    df = r.parquet(path)
    if specs:
        df = df.where(F.col("topic").isin(*[s.topic for s in specs]))
    return df


def kafka_options(bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> dict:
    """Options for Spark's Kafka source: earliest start, tolerant of lost or rewound offsets."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def stream_kafka(spark: SparkSession, bootstrap_servers: str, *specs: TableSpec, **kw) -> DataFrame:
    """The broker records straight from Kafka (needs the Kafka connector on the classpath)."""
    opts = kafka_options(bootstrap_servers, [s.topic for s in specs], **kw)
    return spark.readStream.format("kafka").options(**opts).load()
