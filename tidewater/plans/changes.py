"""Jobs over the change log: decoding views, current state, history and health reports.

Every job takes ``(spark, folder)``; ``folder`` holds ``change_log.parquet``.
Jobs that read one table's changes filter on its topic first, so the filter
reaches the Parquet scan and other topics are never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import epoch_seconds, micros_timestamp, ms_date, ms_timestamp, utf8_text
from tidewater.operators import envelope as env
from tidewater.operators.merge import distinct_changes, latest
from tidewater.operators.sequence import with_max_before, with_previous
from tidewater.schemas import ADDRESSES, ALL_TABLES, PUBLICATIONS, USERS, TableSpec
from tidewater.session import run_dir, use_utc
from tidewater.sources.tables import read_change_log

# Instants used by the incremental and point-in-time reads (epoch ms, UTC).
SINCE_MS = 1710460800000   # 2024-03-15 00:00
AS_OF_MS = 1706745600000   # 2024-02-01 00:00
# A change that reaches the broker more than a minute after processing is late.
LATE_LAG_MS = 60_000

IDENTITY = env.change_identity()


def user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid change events of the users table, exact repeats included."""
    use_utc(spark)
    return env.valid_changes(read_change_log(spark, folder, USERS), [USERS])


def all_changes(spark: SparkSession, folder: str, images: bool = False) -> DataFrame:
    """Valid change events of every captured table."""
    use_utc(spark)
    return env.valid_changes(read_change_log(spark, folder, *ALL_TABLES), ALL_TABLES, images)


def user_rows(changes: DataFrame, extra: tuple = ()) -> DataFrame:
    """Lake-shaped user rows (row fields, op, ts_ms, lsn, ts_unix, year, month, day, then ``extra``)."""
    return env.lake_columns(changes, USERS, extra)


def _after_fields(spec: TableSpec = USERS) -> list:
    img = f"after_{spec.table}"
    return [F.col("id")] + [F.col(f"{img}.{c}").alias(c) for c in spec.columns if c != spec.key]


def current_user_rows(spark: SparkSession, folder: str, as_of_ms: int | None = None,
                      keep_deletes: bool = False) -> DataFrame:
    """Each user's winning change by (ts_ms, lsn); deleted users dropped unless asked for."""
    ch = user_changes(spark, folder)
    if as_of_ms is not None:
        ch = ch.where(F.col("ts_ms") <= F.lit(as_of_ms))
    won = latest(user_rows(ch), ["id"])
    return won if keep_deletes else won.where(F.col("op") != "d")


# -- the entry job -----------------------------------------------------------------

def current_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many current users last changed on each UTC day."""
    return (current_user_rows(spark, folder)
            .groupBy("year", "month", "day").agg(F.count("*").alias("users")))


# -- decoding views ----------------------------------------------------------------

def decode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value bytes of every record as UTF-8 text."""
    df = read_change_log(spark, folder)
    return df.select("topic", "partition", "offset",
                     utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"))


def envelope_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed user change events: op, times, log position, before key and after image."""
    ch = user_changes(spark, folder)
    return ch.select("partition", "offset", "op", "ts_ms", "source_ts_ms", "lsn", "tx_id", "snapshot",
                     "before_id", F.col("after_usuario").alias("after"))


def flatten_after(spark: SparkSession, folder: str) -> DataFrame:
    """User changes with the row image lifted into columns."""
    ch = user_changes(spark, folder)
    return ch.select("partition", "offset", *_after_fields(), "op", "ts_ms")


def bare_payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """User records that arrive as a bare payload, decoded like wrapped ones."""
    use_utc(spark)
    recs = read_change_log(spark, folder, USERS)
    p = env.parse_records(recs, [USERS])
    e = "_env_usuario_usuario.value"
    op = F.col(f"{e}.op")
    key = F.when(op == "d", env.row_key(USERS, "before")).otherwise(env.row_key(USERS, "after"))
    ok = (F.col("value").isNotNull() & F.col(f"{e}.payload").isNull() & op.isin("r", "c", "u", "d")
          & ~env.type_mismatch([USERS], "") & key.isNotNull())
    after = [F.when(op != "d", env.image(USERS, "after")[c]).alias(c) for c in USERS.columns if c != "id"]
    return p.where(ok).select("partition", "offset", key.alias("id"), *after,
                              op.alias("op"), F.col(f"{e}.ts_ms").alias("ts_ms"))


def epoch_seconds_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each user change's event time in epoch seconds."""
    ch = user_changes(spark, folder)
    return ch.select("partition", "offset", "ts_ms", epoch_seconds(F.col("ts_ms")).alias("ts_unix"))


def epoch_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Change time, row creation and row update as timestamps."""
    ch = user_changes(spark, folder)
    return ch.select("partition", "offset",
                     ms_timestamp(F.col("ts_ms")).alias("change_time"),
                     micros_timestamp(F.col("after_usuario.created_at")).alias("created_time"),
                     micros_timestamp(F.col("after_usuario.updated_at")).alias("updated_time"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Integer year, month and day of each change: the lake's partition columns."""
    ch = user_changes(spark, folder)
    d = ms_date(F.col("ts_ms"))
    return ch.select("partition", "offset", "ts_ms",
                     F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be decoded, with the reason, stored as a table beside the lake's."""
    use_utc(spark)
    path = f"{run_dir(spark, 'decode_rejects')}/rejects"
    env.rejects(read_change_log(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def console_rows(changes: DataFrame) -> DataFrame:
    """The decoded user change as the console tail shows it."""
    d = ms_date(F.col("ts_ms"))
    return changes.select(*_after_fields(), "op", "ts_ms", epoch_seconds(F.col("ts_ms")).alias("ts_unix"),
                          F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day"))


def console_decode_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid user change decoded, none merged (the batch form of the console tail)."""
    return console_rows(user_changes(spark, folder))


# -- current state and history -----------------------------------------------------

def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's single latest change, deletes included."""
    return current_user_rows(spark, folder, keep_deletes=True)


def changes_since(spark: SparkSession, folder: str, since_ms: int = SINCE_MS) -> DataFrame:
    """Current version of every user changed after ``since_ms``; deletes shown as such."""
    return current_user_rows(spark, folder, keep_deletes=True).where(F.col("ts_ms") > F.lit(since_ms))


def state_as_of(spark: SparkSession, folder: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Every user's row as it stood at ``as_of_ms``, however late changes arrived."""
    return current_user_rows(spark, folder, as_of_ms=as_of_ms)


def _deliveries(changes: DataFrame) -> DataFrame:
    """Distinct changes with the time their first record reached the broker."""
    return distinct_changes(changes, ["topic"] + IDENTITY)


# A key's changes are spread over this many groups when they are compared with its delete.
SPREAD = 32


def _older_but_later(deletes: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Changes older than their key's delete yet delivered after it, counted per key.

    ``deletes`` has one row per key; it is repeated for each of ``SPREAD``
    parts of a key's changes, so a hot key is joined in many tasks.  The repeated
    deletes grow with the log, so they are merged by key and never broadcast.
    """
    d = deletes.select(*keys, F.struct("ts_ms", "lsn").alias("_deleted"), F.col("delivered").alias("_at"),
                       F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    c = changes.select(*keys, "ts_ms", "lsn", "delivered",
                       F.pmod(F.xxhash64("ts_ms", "lsn", "op"), F.lit(SPREAD)).cast("int").alias("_part"))
    return (c.join(d.hint("merge"), [*keys, "_part"])
            .where((F.struct("ts_ms", "lsn") < F.col("_deleted")) & (F.col("delivered") > F.col("_at")))
            .groupBy(*keys).agg(F.max("_deleted.ts_ms").alias("delete_ts_ms"), F.count("*").alias("late_changes"),
                                F.max("delivered").alias("last_delivered")))


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose latest change is a delete, and how many older changes arrived after it."""
    ch = _deliveries(user_changes(spark, folder))
    dels = latest(ch, ["id"]).where(F.col("op") == "d")
    late = _older_but_later(dels, ch, ["id"]).select("id", "late_changes")
    return (dels.join(late.hint("merge"), "id", "left")
            .select("id", "ts_ms", "lsn", F.coalesce("late_changes", F.lit(0)).cast("bigint").alias("late_changes")))


def keys_split_across_days(spark: SparkSession, folder: str) -> DataFrame:
    """Users that a day-partitioned table holds more than once."""
    ch = user_changes(spark, folder).where(F.col("op") != "d")
    days = ch.select("id", ms_date(F.col("ts_ms")).alias("d")).distinct()
    return (days.groupBy("id").agg(F.count("*").alias("days"), F.min("d").alias("first_day"),
                                   F.max("d").alias("last_day"))
            .where(F.col("days") > 1))


HISTORY_COLUMNS = ("nome", "sobrenome", "idade", "telefone", "email")


def column_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and version, the columns that changed, with old and new values.

    Versions are ordered by (ts_ms, lsn) within a user, day by day, so a user
    with a large share of all changes is split over many tasks.
    """
    ch = user_changes(spark, folder).where(F.col("op") != "d")
    rows = distinct_changes(ch.select("id", "ts_ms", "lsn", "op", "source_table", "topic",
                                      *[F.col(f"after_usuario.{c}").cast("string").alias(c) for c in HISTORY_COLUMNS]),
                            ["id", "ts_ms", "lsn"], extra=list(HISTORY_COLUMNS), delivered=None)
    prev = with_previous(rows.withColumn("_v", F.lit(True)), ["id"], ["ts_ms", "lsn"], [*HISTORY_COLUMNS, "_v"],
                         ms_date(F.col("ts_ms")))
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")),
                             F.struct(F.lit(c).alias("column_name"), F.col(f"prev_{c}").alias("old_value"),
                                      F.col(c).alias("new_value"))) for c in HISTORY_COLUMNS])
    return (prev.where(F.col("prev__v").isNotNull())
            .select("id", "ts_ms", "lsn", F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d"))
            .select("id", "ts_ms", "lsn", "d.column_name", "d.old_value", "d.new_value"))


# -- volume and health reports -----------------------------------------------------

def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users changed on each UTC day."""
    ch = user_changes(spark, folder)
    return (ch.select(ms_date(F.col("ts_ms")).alias("change_date"), "id").distinct()
            .groupBy("change_date").agg(F.count("*").alias("users")))


def changes_per_table_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid changes per source table, day and operation."""
    ch = all_changes(spark, folder).select(*IDENTITY).distinct()
    return (ch.groupBy("source_table", ms_date(F.col("ts_ms")).alias("change_date"), "op")
            .agg(F.count("*").alias("changes")))


def distinct_keys_approx(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct keys changed per table and day.

    A HyperLogLog sketch per group (``lg_k`` = 14: about 0.8% standard error,
    exact while a group is small).  Sketches merge, so per-batch results can be
    combined without revisiting the data.
    """
    ch = all_changes(spark, folder)
    return (ch.groupBy("source_table", ms_date(F.col("ts_ms")).alias("change_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).alias("approx_keys")))


def most_changed_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most frequently changed keys of each table (a skew report)."""
    per_key = (all_changes(spark, folder).select(*IDENTITY).distinct()
               .groupBy("source_table", "id").agg(F.count("*").alias("changes")))
    w = Window.partitionBy("source_table").orderBy(F.col("changes").desc(), F.col("id").asc())
    return (per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("source_table", "rank", "id", "changes"))


def _lags(spark: SparkSession, folder: str) -> DataFrame:
    ch = _deliveries(all_changes(spark, folder))
    return ch.withColumn("lag_ms", F.unix_millis(F.col("delivered")) - F.col("ts_ms"))


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery lag per topic partition, and how many changes arrived very late."""
    return (_lags(spark, folder).groupBy("topic", "partition")
            .agg(F.count("*").alias("records"), F.avg("lag_ms").alias("avg_lag_ms"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.count_if(F.col("lag_ms") > LATE_LAG_MS).alias("late_records")))


def lag_percentiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery lag per topic."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (_lags(spark, folder).groupBy("topic")
            .agg(F.count("*").alias("records"), q.alias("q"))
            .select("topic", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Changes delivered after a newer change to the same key.

    The newest change delivered strictly earlier is looked up day by day, so a
    hot key spreads over many tasks.
    """
    ch = _deliveries(all_changes(spark, folder)).select(
        "topic", "id", "op", "ts_ms", "lsn", "delivered", F.unix_micros("delivered").alias("_t"))
    seen = with_max_before(ch, ["topic", "id"], "_t", ["ts_ms", "lsn"], F.to_date("delivered"))
    return (seen.where(F.col("max_before") > F.struct("ts_ms", "lsn"))
            .select("topic", "id", "op", "ts_ms", "lsn", "delivered", F.col("max_first_before").alias("newer_ts_ms")))


def late_changes_after_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted keys that received an older change after the delete was delivered."""
    ch = _deliveries(all_changes(spark, folder))
    dels = latest(ch, ["topic", "id"]).where(F.col("op") == "d")
    return (_older_but_later(dels, ch, ["topic", "id"])
            .select("topic", "id", "delete_ts_ms", "late_changes", "last_delivered"))


def transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per source transaction: changes, tables touched, time span and commit time."""
    ch = distinct_changes(all_changes(spark, folder), IDENTITY, extra=["tx_id", "source_ts_ms"], delivered=None)
    return (ch.groupBy("tx_id")
            .agg(F.count("*").alias("changes"), F.array_sort(F.collect_set("source_table")).alias("tables"),
                 F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms"),
                 F.max("source_ts_ms").alias("commit_ms"), F.bool_or(F.col("op") == "r").alias("snapshot")))


def route_tables(spark: SparkSession, folder: str, include: tuple = tuple(s.name for s in ALL_TABLES),
                 publications: dict = PUBLICATIONS) -> DataFrame:
    """Valid records of the listed tables, counted per publication feed, table and op."""
    feed = None
    for name, tables in publications.items():
        cond = F.col("source_table").isin(*tables)
        feed = F.when(cond, F.lit(name)) if feed is None else feed.when(cond, F.lit(name))
    ch = (all_changes(spark, folder)
          .withColumn("source_table", F.concat_ws(".", "source_schema", "source_name"))
          .where(F.col("source_table").isin(*include)))
    return (ch.withColumn("feed", feed).where(F.col("feed").isNotNull())
            .groupBy("feed", "source_table", "op").agg(F.count("*").alias("records")))


def unknown_fields_report(spark: SparkSession, folder: str) -> DataFrame:
    """Row-image members that the declared schemas lack: upstream schema drift."""
    use_utc(spark)
    recs = read_change_log(spark, folder, *ALL_TABLES)
    images = "struct<before: map<string,string>, after: map<string,string>, op: string, ts_ms: bigint>"
    loose = f"struct<payload: {images}, before: map<string,string>, after: map<string,string>, op: string, ts_ms: bigint>"
    declared = None
    for s in ALL_TABLES:
        cond = F.col("topic") == s.topic
        arr = F.array(*[F.lit(c) for c in s.columns])
        declared = F.when(cond, arr) if declared is None else declared.when(cond, arr)
    parsed = F.from_json(env.enclosed(utf8_text(F.col("value"))), f"value {loose}")
    p = recs.select("topic", parsed["value"].alias("j"))
    wrapped = F.col("j.payload").isNotNull()
    bare = F.col("j.payload").isNull() & F.col("j.op").isNotNull()
    before = F.when(wrapped, F.col("j.payload.before")).otherwise(F.col("j.before"))
    after = F.when(wrapped, F.col("j.payload.after")).otherwise(F.col("j.after"))
    ts = F.when(wrapped, F.col("j.payload.ts_ms")).otherwise(F.col("j.ts_ms"))
    keys = F.array_union(F.coalesce(F.map_keys(before), F.array().cast("array<string>")),
                         F.coalesce(F.map_keys(after), F.array().cast("array<string>")))
    fields = (p.where(wrapped | bare)
              .select("topic", ts.alias("ts_ms"), F.array_except(keys, declared).alias("extra"))
              .where(F.size("extra") > 0)
              .select("topic", "ts_ms", F.explode("extra").alias("field")))
    return fields.groupBy("topic", "field").agg(F.count("*").alias("records"), F.min("ts_ms").alias("first_ts_ms"),
                                                F.max("ts_ms").alias("last_ts_ms"))


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the broker delivered more than once, identical in all columns."""
    df = read_change_log(spark, folder)
    cols = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    return (df.groupBy(*cols).agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1).select("topic", "partition", "offset", "timestamp", "copies"))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps and rewinds in each topic partition's offsets, ordered by append time.

    A broker partition can hold a large share of all records, so the previous
    offset is looked up hour by hour, not in a window per partition.
    """
    recs = read_change_log(spark, folder)
    # Exact repeats count once; the record bytes enter the shuffle as two 64-bit hashes.
    df = (recs.select("topic", "partition", "offset", "timestamp", "timestampType",
                      F.xxhash64("key").alias("_hk"), F.xxhash64("value").alias("_hv"),
                      F.hash("key", "value").alias("_h2"))
          .dropDuplicates().select("topic", "partition", "offset", "timestamp"))
    steps = with_previous(df, ["topic", "partition"], ["timestamp", "offset"], ["offset"],
                          F.date_trunc("hour", "timestamp"))
    steps = steps.where(F.col("prev_offset").isNotNull() & (F.col("offset") != F.col("prev_offset") + 1))
    kind = F.when(F.col("offset") > F.col("prev_offset"), F.lit("gap")).otherwise(F.lit("rewind"))
    return steps.select("topic", "partition", "prev_offset", "offset", kind.alias("kind"),
                        F.when(F.col("offset") > F.col("prev_offset"),
                               F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
                        F.col("timestamp").alias("at"))


def users_with_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Current users with the count and states of their current addresses."""
    ch = all_changes(spark, folder, images=True).where(F.col("source_table").isin(USERS.name, ADDRESSES.name))
    cur = latest(ch.select("source_table", "id", "op", "ts_ms", "lsn",
                           F.col("after_endereco.usuario_id").alias("usuario_id"),
                           F.col("after_endereco.estado").alias("estado")), ["source_table", "id"])
    cur = cur.where(F.col("op") != "d")
    users = cur.where(F.col("source_table") == USERS.name).select("id")
    addr = (cur.where(F.col("source_table") == ADDRESSES.name)
            .groupBy(F.col("usuario_id").alias("id"))
            .agg(F.count("*").alias("addresses"), F.array_sort(F.collect_set("estado")).alias("states")))
    return (users.join(addr, "id", "left")
            .select("id", F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"),
                    F.coalesce("states", F.array().cast("array<string>")).alias("states")))
