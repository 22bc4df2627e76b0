"""Structured Streaming jobs: change records to lake tables, archives and consoles.

The upsert stream decodes each micro-batch, writes its rejects, and merges the
valid changes into a :class:`~tidewater.operators.lake.LakeTable` inside
``foreachBatch``.  The merge is idempotent, so a batch replayed after a failure
between the table write and the checkpoint commit changes nothing; rejects are
written per batch id with overwrite for the same reason.  Ranking
(``row_number``) is not allowed on a streaming DataFrame, which is why the
merge runs on each micro-batch as a batch DataFrame.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import utf8_text
from tidewater.operators import envelope as env
from tidewater.operators.lake import LakeTable
from tidewater.schemas import TableSpec

# Trigger interval of the always-on jobs.
TRIGGER_INTERVAL = "2 seconds"
# Tasks per core that write the small files of an archive.
TASKS_PER_CORE = 2


def rejected_changes(decoded: DataFrame, tables: dict[str, LakeTable]) -> DataFrame:
    """Decoded records that do not reach ``tables`` (by source table name), with the reason."""
    reason = F.col("reason")
    for name, table in tables.items():
        if table.deletes == "ignore":
            reason = F.coalesce(reason, F.when((F.col("op") == "d") & (F.col("source_table") == name),
                                               F.lit("delete_not_applied")))
    return (decoded.where(F.col("value").isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "timestamp", "reason", "value_text"))


def upsert_batch(table: LakeTable, rejects_path: str, specs: list[TableSpec] | None = None,
                 tables: dict | None = None) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: decode, store rejects, merge into the lake table(s).

    With ``tables`` (spec name -> LakeTable) one stream feeds several tables.
    """
    specs = specs or [table.spec]
    tables = tables or {table.spec.name: table}

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        decoded = env.decode_changes(batch, specs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejected_changes(decoded, tables).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
            good = decoded.where(F.col("value").isNotNull() & F.col("reason").isNull())
            for s in specs:
                rows = env.lake_columns(good.where(F.col("source_table") == s.name), s)
                tables[s.name].apply(spark, rows, batch_id)
        finally:
            decoded.unpersist()

    return run


def start_upsert(source: DataFrame, table: LakeTable, rejects_path: str, checkpoint: str,
                 trigger: dict | None = None, batch_fn: Callable | None = None, name: str | None = None) -> StreamingQuery:
    """Start the upsert stream; ``trigger`` defaults to a micro-batch every two seconds."""
    w = (source.writeStream.foreachBatch(batch_fn or upsert_batch(table, rejects_path))
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"processingTime": TRIGGER_INTERVAL}))
    return w.start()


def run_until_caught_up(query: StreamingQuery, once: bool) -> None:
    """Wait for an ``availableNow`` query to finish, or let a timed one drain its input and stop."""
    if once:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception():
        raise query.exception()


def archive_records(source: DataFrame, path: str, checkpoint: str, records_per_file: int = 10,
                    trigger: dict | None = None) -> StreamingQuery:
    """Copy every record into JSON-lines files foldered by topic and partition.

    Key and value are stored as UTF-8 text; the file sink's log makes the
    archive exactly-once across restarts.  Making so many files takes longer than
    anything else here, so the records are dealt out evenly to all cores first.
    """
    tasks = source.sparkSession.sparkContext.defaultParallelism * TASKS_PER_CORE
    out = source.repartition(tasks).select("topic", "partition", "offset", "timestamp",
                        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"))
    return (out.writeStream.format("json").partitionBy("topic", "partition")
            .option("maxRecordsPerFile", str(records_per_file))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def copy_records(source: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land the records unchanged in a Parquet sink (exactly-once through the sink log)."""
    return (source.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(path))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of text, compressed together."""
    for lines in batches:
        yield pa.RecordBatch.from_pydict({"lines": [zlib.compress("\n".join(lines.column(0).to_pylist()).encode())]})


def print_rows(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch in full, one line each.

    The batch is worked out in parallel and kept, compressed, on the executors' disks; the
    driver then takes one part after the other, so its memory does not depend on the batch.
    """
    shown = [F.coalesce(F.replace(F.col(f"`{c}`").cast("string"), F.lit("\n"), F.lit("\\n")), F.lit("NULL")) for c in batch.columns]
    lines = batch.select(F.concat_ws("|", *shown)).mapInArrow(_packed, "lines binary").persist(StorageLevel.DISK_ONLY)
    try:
        lines.count()
        print(f"Batch: {batch_id}", "|".join(batch.columns), sep="\n")
        for row in lines.toLocalIterator():
            print(zlib.decompress(row[0]).decode())
    finally:
        lines.unpersist()


def console_tail(decoded: DataFrame, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Print decoded rows in full; continuous processing where the source supports it."""
    if continuous:
        w = decoded.writeStream.format("console").option("truncate", "false").option("numRows", str(2**31 - 1))
        return w.option("checkpointLocation", checkpoint).trigger(continuous="1 second").start()
    return (decoded.writeStream.foreachBatch(print_rows).option("checkpointLocation", checkpoint)
            .trigger(processingTime=TRIGGER_INTERVAL).start())
