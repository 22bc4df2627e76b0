"""Jobs that build, stream into, publish and query the lake tables.

Every job takes ``(spark, folder)``; the change records are
``<folder>/change_log.parquet``.  Tables, checkpoints and rejects live below
the session's shared folder (``spark.checkpoint.dir``): a fresh folder per run
unless a job says otherwise.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import epoch_seconds, ms_date
from tidewater.operators import capture, exports
from tidewater.operators import envelope as env
from tidewater.operators.lake import PARTITION_COLUMNS, LakeTable
from tidewater.operators.merge import latest
from tidewater.operators.orphans import OrphanList
from tidewater.plans.capture import write_rejects
from tidewater.plans.changes import console_rows, user_changes, user_rows
from tidewater.schemas import ALL_TABLES, EXPORT_NAMES, USERS
from tidewater.session import run_dir, shared_dir, use_utc
from tidewater.sources.tables import (FILES_PER_TRIGGER, read_change_log, read_table, stream_change_log, table_names,
                                      table_path)
from tidewater.streaming import cdc
from tidewater.streaming.versions import newer_versions, start_with_state

# First day of the second batch of the partitioned-write job (UTC).
SECOND_BATCH_FROM = dt.datetime(2024, 3, 1)


def users_table(root: str, compat: bool = False) -> LakeTable:
    """The users lake table: current rows by default, or the day-keyed arrival-order variant."""
    if compat:
        return LakeTable(f"{root}/usuarios", USERS, scope="partition", order="arrival", deletes="ignore")
    return LakeTable(f"{root}/usuarios", USERS)


def stream_upsert(spark: SparkSession, source: str | DataFrame, root: str, compat: bool = False,
                  once: bool = True, batch_fn=None, files_per_batch: int = FILES_PER_TRIGGER,
                  table: LakeTable | None = None) -> LakeTable:
    """Run the upsert stream from ``source`` into ``root`` until the input is consumed.

    ``source`` is a folder of record files, or any stream with the broker's
    record columns, such as ``stream_kafka`` gives.  ``table`` replaces the
    default table below ``root``.

    The checkpoint is ``root/_checkpoint``: running again with the same root
    resumes after the last committed batch.
    """
    use_utc(spark)
    table = table or users_table(root, compat)
    if isinstance(source, str):
        source = stream_change_log(spark, source, USERS, max_files_per_trigger=files_per_batch)
    trigger = {"availableNow": True} if once else {"processingTime": cdc.TRIGGER_INTERVAL}
    q = cdc.start_upsert(source, table, f"{root}/rejects", f"{root}/_checkpoint", trigger,
                         batch_fn=batch_fn(table, f"{root}/rejects") if batch_fn else None)
    cdc.run_until_caught_up(q, once)
    return table


def cdc_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream user changes into the current-row lake table; deletes applied."""
    table = stream_upsert(spark, table_path(folder, "change_log"), run_dir(spark, "cdc_stream_upsert"))
    return table.read(spark)


def stream_new_versions(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_TRIGGER) -> LakeTable:
    """Stream user changes into the current-row table, without those that an earlier batch has outdated.

    Replayed and late changes end in the stream's keyed state, so they cause no
    rewrite.  Rejects are not stored.  Running again with the same ``root`` resumes.
    """
    use_utc(spark)
    table = users_table(root)
    records = stream_change_log(spark, source, USERS, max_files_per_trigger=files_per_batch)
    news = newer_versions(env.lake_columns(env.valid_changes(records, [USERS]), USERS), [USERS.key])
    q = start_with_state(
        news.writeStream.foreachBatch(lambda batch, batch_id: table.apply(batch.sparkSession, batch, batch_id) and None)
        .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True))
    cdc.run_until_caught_up(q, True)
    return table


def new_versions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current users, streamed through keyed state that stops replayed and late changes."""
    return stream_new_versions(spark, table_path(folder, "change_log"), run_dir(spark, "new_versions_stream")).read(spark)


def cdc_stream_upsert_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The day-keyed, arrival-order stream with deletes sent to rejects, on a two-second trigger."""
    table = stream_upsert(spark, table_path(folder, "change_log"), run_dir(spark, "cdc_stream_upsert_compat"),
                          compat=True, once=False)
    return table.read(spark)


def change_record_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every record read as a stream from the earliest position and landed unchanged."""
    root = run_dir(spark, "change_record_source")
    q = cdc.copy_records(stream_change_log(spark, table_path(folder, "change_log")), f"{root}/records",
                         f"{root}/_checkpoint")
    cdc.run_until_caught_up(q, True)
    return spark.read.parquet(f"{root}/records")


def raw_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every record as JSON lines, ten per file, and read the archive back."""
    root = run_dir(spark, "raw_archive_stream")
    q = cdc.archive_records(stream_change_log(spark, table_path(folder, "change_log")), f"{root}/archive",
                            f"{root}/_checkpoint")
    cdc.run_until_caught_up(q, True)
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    back = spark.read.schema(schema).json(f"{root}/archive")
    return back.select("topic", "partition", "offset", "timestamp", "key", "value")


def console_decode_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Print every decoded user change in full on a two-second trigger; return the rows shown."""
    use_utc(spark)
    root = run_dir(spark, "console_decode_tail")
    records = stream_change_log(spark, table_path(folder, "change_log"), USERS)
    decoded = console_rows(env.valid_changes(records, [USERS]))
    q = cdc.console_tail(decoded, f"{root}/_checkpoint")
    cdc.run_until_caught_up(q, False)
    return console_rows(user_changes(spark, folder))


def snapshot_bootstrap_then_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the users table from the earlier export, then stream the change log on top."""
    use_utc(spark)
    root = run_dir(spark, "snapshot_bootstrap_then_tail")
    prev = read_table(spark, folder, "usuario_prev")
    write_rejects(spark, exports.rejected(prev), "snapshot_bootstrap_then_tail")
    seed = capture.snapshot_changes(exports.converted(exports.accepted(prev), USERS), USERS)
    table = users_table(root)
    table.apply(spark, _as_lake_rows(seed), "snapshot")
    stream_upsert(spark, table_path(folder, "change_log"), root)
    return table.read(spark)


def _as_lake_rows(changes: DataFrame) -> DataFrame:
    d = ms_date(F.col("ts_ms"))
    return changes.select("*", epoch_seconds(F.col("ts_ms")).alias("ts_unix"), F.year(d).alias("year"),
                          F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def replay_day_batches(spark: SparkSession, folder: str, table: LakeTable, root: str,
                       one_by_one: bool = False) -> LakeTable:
    """Apply the user changes to ``table`` as one batch per delivery day, in day order.

    By default the day batches are merged in one pass in which a change of a
    later day outranks every earlier one (see ``LakeTable.apply``); this gives
    the same table as ``one_by_one`` with one shuffle instead of one merge per day.
    Records that do not reach the table are stored in ``root/rejects``.
    """
    use_utc(spark)
    decoded = env.decode_changes(read_change_log(spark, folder, USERS), [USERS])
    cdc.rejected_changes(decoded, {USERS.name: table}).write.parquet(f"{root}/rejects")
    rows = user_rows(user_changes(spark, folder), extra=(F.to_date("timestamp").alias("_batch"),))
    if not one_by_one:
        table.apply(spark, rows, "days", arrival="_batch")
        return table
    rows = rows.persist()
    # One entry per delivery day: bounded by the calendar.
    for d in sorted(r[0] for r in rows.select("_batch").distinct().collect()):
        table.apply(spark, rows.where(F.col("_batch") == F.lit(d)), d.strftime("%Y%m%d"))
    return table


def upsert_partition_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Day-keyed table, later delivery day wins even if older, deletes never applied."""
    root = run_dir(spark, "upsert_partition_arrival")
    return replay_day_batches(spark, folder, users_table(root, compat=True), root).read(spark)


def upsert_global_event(spark: SparkSession, folder: str) -> DataFrame:
    """Current-row table fed one delivery day at a time; newest change wins, deletes remembered."""
    root = run_dir(spark, "upsert_global_event")
    return replay_day_batches(spark, folder, users_table(root), root).read(spark)


def partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """First load up to a cut-off day, then a second batch; report which partitions it rewrote."""
    use_utc(spark)
    root = run_dir(spark, "partitioned_write")
    table = users_table(root)
    ch = user_changes(spark, folder)
    cut = F.col("timestamp") < F.lit(SECOND_BATCH_FROM).cast("timestamp")
    first = user_rows(ch.where(cut))
    table.apply(spark, first, "first")
    before = latest(first, ["id"]).select("id", *PARTITION_COLUMNS, F.struct(*table.columns).alias("b"))
    table.apply(spark, user_rows(ch.where(~cut)), "second")
    after = table.read_all(spark).select("id", *PARTITION_COLUMNS, F.struct(*table.columns).alias("a"))
    changed = (before.join(after, ["id", *PARTITION_COLUMNS], "full_outer")
               .where(~F.col("a").eqNullSafe(F.col("b"))).select(*PARTITION_COLUMNS).distinct()
               .withColumn("rewritten", F.lit(True)))
    return (table.partition_counts(spark).join(changed, list(PARTITION_COLUMNS), "left")
            .select(*PARTITION_COLUMNS, "rows", F.coalesce("rewritten", F.lit(False)).alias("rewritten")))


def build_users_table(spark: SparkSession, folder: str, root: str) -> LakeTable:
    """The current-row users table from the whole change log in one batch."""
    table = users_table(root)
    table.apply(spark, user_rows(user_changes(spark, folder)), "all")
    return table


def lake_scan(spark: SparkSession, folder: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Visible users of the lake table whose partition lies in ``year``/``month``."""
    table = build_users_table(spark, folder, run_dir(spark, "lake_scan"))
    return table.read(spark, year=year, month=month)


def publish(spark: SparkSession, table: LakeTable, database: str = "lake", name: str = "usuarios") -> str:
    """Register ``table`` as an external partitioned Parquet table.

    Publishing again points the name at the given table's folder and columns;
    the files of an external table stay when its entry is replaced.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_dir(spark)}/catalog/{database}.db'")
    full = f"{database}.{name}"
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.spec.row.fields)
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"""CREATE TABLE {full} ({cols}, op string, ts_ms bigint, lsn bigint, ts_unix double,
                  year int, month int, day int) USING parquet PARTITIONED BY (year, month, day)
                  LOCATION '{table.path}'""")
    spark.catalog.recoverPartitions(full)
    return full


def lake_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the users table, publish it in the catalog, and count visible rows per partition."""
    root = run_dir(spark, "lake_catalog_publish")
    table = stream_upsert(spark, table_path(folder, "change_log"), root)
    full = publish(spark, table)
    spark.catalog.refreshTable(full)
    return (spark.table(full).where(F.col("op") != "d").groupBy("year", "month", "day")
            .agg(F.count("*").alias("rows")))


def external_table_roundtrip(spark: SparkSession, folder: str, path: str | None = None,
                             name: str = "exports.compras") -> DataFrame:
    """Write the purchases export as an external table partitioned by payment status and read it back."""
    use_utc(spark)
    path = path or f"{run_dir(spark, 'external')}/compras"
    df = read_table(spark, folder, "compras")
    # A status that left the export must leave the table too, so the whole table is replaced.
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status_pagamento").parquet(path)
    db = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{shared_dir(spark)}/catalog/{db}.db'")
    cols = ", ".join(f"{c} string" for c in df.columns if c != "status_pagamento")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}, status_pagamento string) USING parquet "
              f"PARTITIONED BY (status_pagamento) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


DEFAULT_LAKE_SQL = """
SELECT u.id, u.nome, count(c.id) AS purchases, u.year, u.month, u.day
FROM lake_usuarios u LEFT JOIN compras c ON c.usuario_id = u.id
GROUP BY u.id, u.nome, u.year, u.month, u.day
"""


def lake_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_LAKE_SQL) -> DataFrame:
    """Register the lake table and every table of ``folder`` as views under their names, then run ``sql``."""
    table = build_users_table(spark, folder, run_dir(spark, "lake_sql"))
    table.read(spark).createOrReplaceTempView("lake_usuarios")
    for name in table_names(spark, folder):
        read_table(spark, folder, name).createOrReplaceTempView(name)
    return spark.sql(sql)


def lake_tables(root: str) -> dict[str, LakeTable]:
    """The four captured tables' lake tables below ``root``, by source table name."""
    return {s.name: LakeTable(f"{root}/{EXPORT_NAMES[s]}", s) for s in ALL_TABLES}


def backfill(spark: SparkSession, folder: str, root: str) -> dict[str, LakeTable]:
    """Load all four captured tables from the change log into lake tables, rejects beside them."""
    use_utc(spark)
    recs = read_change_log(spark, folder, *ALL_TABLES)
    decoded = env.decode_changes(recs, ALL_TABLES)
    # Raw text is kept for rejects only.
    decoded = decoded.where(F.col("value").isNotNull()).withColumn(
        "value_text", F.when(F.col("reason").isNotNull(), F.col("value_text"))).drop("key", "value")
    decoded.write.mode("overwrite").parquet(f"{root}/_decoded")
    decoded = spark.read.parquet(f"{root}/_decoded")
    rejected = (decoded.where(F.col("reason").isNotNull())
                .select("topic", "partition", "offset", "timestamp", "reason", "value_text"))
    rejected.write.mode("overwrite").parquet(f"{root}/rejects")
    good = decoded.where(F.col("reason").isNull())
    tables = lake_tables(root)
    for name, t in tables.items():
        t.apply(spark, env.lake_columns(good.where(F.col("source_table") == name), t.spec), "backfill")
    return tables


def cdc_backfill_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Live, deleted and rejected counts after loading all four tables from the change log."""
    root = run_dir(spark, "cdc_backfill_all_tables")
    counts = []
    for name, t in backfill(spark, folder, root).items():
        counts.append(t.read_all(spark).agg(
            F.lit(name).alias("source_table"), F.count_if(F.col("op") != "d").alias("live_keys"),
            F.count_if(F.col("op") == "d").alias("deleted_keys")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    rej = spark.read.parquet(f"{root}/rejects").groupBy(
        F.regexp_replace("topic", r"^[^.]+\.", "").alias("source_table")).agg(F.count("*").alias("rejected"))
    return (out.join(rej, "source_table", "left")
            .select("source_table", "live_keys", "deleted_keys",
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))


def stream_all_tables(spark: SparkSession, source: DataFrame, root: str, once: bool = True) -> dict[str, LakeTable]:
    """Stream the changes of all four captured tables into their lake tables below ``root``.

    ``source`` is any stream with the broker's record columns.  Rejects lie in
    ``root/rejects``; running again with the same ``root`` resumes.
    """
    use_utc(spark)
    tables = lake_tables(root)
    trigger = {"availableNow": True} if once else {"processingTime": cdc.TRIGGER_INTERVAL}
    run = cdc.upsert_batch(tables[USERS.name], f"{root}/rejects", list(ALL_TABLES), tables)
    q = cdc.start_upsert(source, tables[USERS.name], f"{root}/rejects", f"{root}/_checkpoint", trigger, batch_fn=run)
    cdc.run_until_caught_up(q, once)
    return tables


def cdc_stream_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Visible rows of all four lake tables after streaming the change log into them."""
    source = stream_change_log(spark, table_path(folder, "change_log"), *ALL_TABLES)
    tables = stream_all_tables(spark, source, run_dir(spark, "cdc_stream_all_tables"))
    parts = [t.read(spark).select(F.lit(name).alias("source_table"), "id", "op", "ts_ms", "lsn", *PARTITION_COLUMNS,
                                  F.array(*[F.col(c).cast("string") for c in t.spec.columns]).alias("row_values"))
             for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _file_report(spark: SparkSession, tables: dict[str, LakeTable]) -> DataFrame:
    parts = [t.files(spark).where(F.col("rows") > 0).select(F.lit(name).alias("source_table"), "*")
             for name, t in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def lake_partition_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Visible rows, files and bytes of every partition of the four lake tables."""
    return _file_report(spark, backfill(spark, folder, run_dir(spark, "lake_partition_file_report")))


def compact_tables(spark: SparkSession, tables: dict[str, LakeTable]) -> DataFrame:
    """Merge the small files of ``tables``; rows and file counts per partition, before and after."""
    keys = ["source_table", *PARTITION_COLUMNS]
    before = _file_report(spark, tables).select(*keys, F.col("files").alias("files_before")).checkpoint()
    for t in tables.values():
        t.compact(spark)
    after = _file_report(spark, tables).select(*keys, "rows", F.col("files").alias("files_after"))
    return after.join(before, keys).select(*keys, "rows", "files_before", "files_after")


def users_table_new_column(spark: SparkSession, folder: str, field: str = "apelido") -> DataFrame:
    """Carry a text field that the source added later into the existing users table.

    Changes without the field build the table with its declared columns.  The
    changes that carry it are then merged under a schema with one more column:
    only the partitions they touch are rewritten, and older files read as null.
    """
    root = run_dir(spark, "users_table_new_column")
    image = F.from_json("value_text", f"payload struct<after struct<{field} variant>>")[
        "payload"]["after"][field]
    text = F.when(F.col("value_text").contains(field) & (F.schema_of_variant(image) == "STRING"),
                  F.try_variant_get(image, "$", "string"))
    rows = env.lake_columns(user_changes(spark, folder).withColumn(field, text), USERS, extra=(field,))
    users_table(root).apply(spark, rows.where(F.col(field).isNull()), "declared")
    wider = replace(USERS, row=T.StructType([*USERS.row.fields, T.StructField(field, T.StringType())]))
    table = LakeTable(f"{root}/usuarios", wider)
    table.apply(spark, rows.where(F.col(field).isNotNull()), "wider")
    publish(spark, table, name=f"usuarios_{field}")
    return table.read(spark).select("id", "nome", field, "ts_ms", "lsn")


def stream_orphans(spark: SparkSession, source: str, root: str, files_per_batch: int = FILES_PER_TRIGGER) -> OrphanList:
    """Keep the list of orphans below ``root`` up to date from a folder of record files, until they are consumed.

    Running again with the same root resumes after the last committed batch.
    """
    use_utc(spark)
    orphans = OrphanList(root)

    def update(batch: DataFrame, batch_id: int) -> None:
        orphans.update(batch.sparkSession, env.valid_changes(batch, ALL_TABLES))
    records = stream_change_log(spark, source, *ALL_TABLES, max_files_per_trigger=files_per_batch)
    q = (records.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).start())
    cdc.run_until_caught_up(q, True)
    return orphans


def current_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows whose parent is missing, kept up to date as changes stream in."""
    return stream_orphans(spark, table_path(folder, "change_log"), run_dir(spark, "current_orphans")).read(spark)
