"""Keyed state in buckets, and the upserts that look their stored rows up in it."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from test_merge import CASES, lake_rows, records, table_view

from tidewater.operators import keyed_log
from tidewater.operators.keyed_log import KeyedLog
from tidewater.operators.lake import LakeTable
from tidewater.schemas import USERS

DAY = 86_400_000


def test_the_newest_entry_counts_and_folders_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_log, "MERGE_AFTER", 3)
    rng, known, days = random.Random(4), {}, KeyedLog(f"{scratch}/k", "key string, day int", ["key"], buckets=4)
    for _ in range(8):
        moved = {str(rng.randrange(30)): rng.randrange(20240101, 20240131) for _ in range(9)}
        known |= moved
        days.add(spark, spark.createDataFrame(list(moved.items()), "key string, day int"))
        keys = spark.createDataFrame([(str(i),) for i in range(40)] * 2 + [(None,)], "key string")
        assert {r["key"]: r["day"] for r in days.find(spark, keys).collect()} == known
        assert {r["key"]: r["day"] for r in days.all(spark).collect()} == known
    assert len(days._folders(spark)) <= 3


def test_a_small_batch_reads_only_its_own_buckets(spark, scratch):
    table = LakeTable(f"{scratch}/t", USERS)
    table.apply(spark, lake_rows(records(spark, [(1, i, "c", str(i), 20, i * DAY) for i in range(200)])))
    bucket = table.key_days.bucket()
    wanted = spark.createDataFrame([("7",)], "key string").select(bucket).first()[0]
    for file in Path(scratch, "t", "_keys").glob("write=*/bucket=*/*.parquet"):
        if file.parent.name != f"bucket={wanted}":
            file.write_bytes(b"made unreadable for the test")
            file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    assert len(table.apply(spark, lake_rows(records(spark, [(2, 900, "u", "7", 21, 8 * DAY)])))) == 2
    found = {r["id"]: (r["day"], r["idade"]) for r in table.read(spark, month=1).where("id in ('7', '8')").collect()}
    assert found == {"7": (9, 21), "8": (9, 20)}


@pytest.mark.parametrize("forget", [False, True])
def test_same_lake_as_one_merge_of_everything(spark, scratch, forget):
    rng = random.Random(8)
    cases = [(b, rng.randrange(1000), rng.choice("cuud"), str(rng.randrange(6)), rng.randrange(90), rng.randrange(5) * DAY + b)
             for b in range(4) for _ in range(6)]
    rows = lake_rows(records(spark, cases)).persist()
    whole, steps = LakeTable(f"{scratch}/whole", USERS), LakeTable(f"{scratch}/steps", USERS)
    whole.apply(spark, rows)
    for b in range(4):
        steps.apply(spark, rows.where(F.col("batch") == b))
        if forget and b == 1:                          # as a table from before the keys were kept
            Path(scratch, "steps", "_keys").rename(f"{scratch}/old_keys")
    assert table_view(spark, steps) == table_view(spark, whole)
