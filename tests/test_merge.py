"""Keyed merges into the lake table, on hand-built change records.

Times are 2024-01-01 00:00 UTC plus an offset; the rows are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import capture
from tidewater.operators import envelope as env
from tidewater.operators.lake import LakeTable
from tidewater.schemas import USERS

BASE_MS = 1704067200000

# (batch, lsn, op, id, idade, offset ms)
CASES = [
    (1, 1, "r", "1", 30, 1000), (1, 2, "r", "2", 25, 1000), (1, 3, "c", "3", 22, 2000),
    (1, 4, "u", "1", 31, 5000), (1, 5, "u", "1", 32, 5000),
    (2, 7, "u", "2", 26, 86399999), (2, 8, "u", "1", 33, 86400000), (2, 9, "d", "3", None, 86401000),
    (3, 6, "u", "3", 23, 6000), (3, 2, "r", "2", 25, 1000),
]


def records(spark, cases):
    rows = [(i, str(c[3]), f"n{c[3]}", None, c[4], None, None, None, None, c[2], BASE_MS + c[5], c[1], c[0])
            for i, c in enumerate(cases)]
    df = spark.createDataFrame(rows, "offset bigint, id string, nome string, sobrenome string, idade int, "
                                     "telefone string, email string, created_at bigint, updated_at bigint, op string, "
                                     "ts_ms bigint, lsn bigint, batch int")
    enc = capture.encode(df, USERS, keep=("offset", "batch"))
    return enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        "partition", "offset", F.lit(dt.datetime(2024, 1, 5)).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"), "batch")


def lake_rows(recs):
    ch = env.valid_changes(recs.drop("batch"), [USERS])
    return env.lake_columns(ch.join(recs.select("offset", "batch"), "offset"), USERS, extra=("batch",))


def table_view(spark, table):
    return sorted((r["id"], r["day"], r["idade"]) for r in table.read(spark).collect())


@pytest.mark.parametrize("scope,order,deletes,expected", [
    ("partition", "arrival", "ignore", [("1", 1, 32), ("1", 2, 33), ("2", 1, 25), ("3", 1, 23)]),
    ("partition", "event", "ignore", [("1", 1, 32), ("1", 2, 33), ("2", 1, 26), ("3", 1, 23)]),
    ("global", "event", "apply", [("1", 2, 33), ("2", 1, 26)]),
])
def test_batches_applied_in_order(spark, scratch, scope, order, deletes, expected):
    rows = lake_rows(records(spark, CASES)).persist()
    table = LakeTable(f"{scratch}/t", USERS, scope=scope, order=order, deletes=deletes)
    for b in (1, 2, 3):
        table.apply(spark, rows.where(F.col("batch") == b), b)
    assert table_view(spark, table) == expected


@pytest.mark.parametrize("scope,order,deletes", [
    ("partition", "arrival", "ignore"), ("global", "event", "apply")])
def test_one_pass_equals_one_by_one(spark, scratch, scope, order, deletes):
    rows = lake_rows(records(spark, CASES)).persist()
    seq = LakeTable(f"{scratch}/seq", USERS, scope=scope, order=order, deletes=deletes)
    for b in (1, 2, 3):
        seq.apply(spark, rows.where(F.col("batch") == b), b)
    one = LakeTable(f"{scratch}/one", USERS, scope=scope, order=order, deletes=deletes)
    one.apply(spark, rows, "all", arrival="batch")
    assert table_view(spark, one) == table_view(spark, seq)


def test_replayed_batch_changes_nothing(spark, scratch):
    rows = lake_rows(records(spark, CASES)).persist()
    table = LakeTable(f"{scratch}/t", USERS)
    for b in (1, 2, 2, 3, 3):
        table.apply(spark, rows.where(F.col("batch") == b), b)
    stored = sorted(tuple(r) for r in table.read_all(spark).collect())
    table.apply(spark, rows.where(F.col("batch") == 3), 3)
    assert sorted(tuple(r) for r in table.read_all(spark).collect()) == stored
    # The delete of key 3 stays as a hidden marker.
    assert [r["op"] for r in table.read_all(spark).where("id = '3'").collect()] == ["d"]


def test_moved_key_leaves_no_empty_partition(spark, scratch):
    rows = lake_rows(records(spark, CASES)).persist()
    table = LakeTable(f"{scratch}/t", USERS)
    table.apply(spark, rows.where(F.col("batch") == 1), 1)
    table.apply(spark, rows.where(F.col("batch") == 2), 2)
    days = sorted((r["day"], r["rows"]) for r in table.partition_counts(spark).collect())
    # Day 1 keeps user 2; day 2 holds user 1 (moved there); user 3 is deleted.
    assert days == [(1, 1), (2, 1)]


def test_a_replacement_cut_short_is_finished_by_the_next_write(spark, scratch, monkeypatch):
    rows = lake_rows(records(spark, CASES)).persist()
    table = LakeTable(f"{scratch}/t", USERS)
    table.apply(spark, rows.where("batch = 1"), 1)

    def dies_midway(self, spark, pending):
        # The old partition is gone and the new one is not there yet.
        os.rename(f"{self.path}/year=2024/month=1/day=1", f"{scratch}/gone")
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(LakeTable, "_replace", dies_midway)
        with pytest.raises(RuntimeError, match="lost"):
            table.apply(spark, rows.where("batch = 2"), 2)
    table.apply(spark, rows.where("batch = 3"), 3)
    assert table_view(spark, table) == [("1", 2, 33), ("2", 1, 26)]
    assert table.recover(spark) == 0


def test_compaction_merges_files_and_keeps_every_row(spark, scratch):
    rows = lake_rows(records(spark, CASES)).persist()
    whole = LakeTable(f"{scratch}/whole", USERS)
    whole.apply(spark, rows, "all")
    table = LakeTable(f"{scratch}/small", USERS)
    for r in whole.read_all(spark).collect():
        (spark.createDataFrame([r], table.schema).write.mode("append")
         .partitionBy("year", "month", "day").parquet(table.path))
    before = sorted(map(tuple, table.read_all(spark).collect()), key=repr)
    assert table.compact(spark) == [20240102]
    assert sorted(map(tuple, table.read_all(spark).collect()), key=repr) == before
    assert {r["files"] for r in table.files(spark).collect()} == {1}
    assert table.compact(spark) == []
