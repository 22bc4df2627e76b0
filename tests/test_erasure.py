"""Erasure of deleted users; all names and records are made up for the test."""

import datetime as dt

from tidewater.plans import lake
from tidewater.plans.erasure import erase_users
from tidewater.schemas import ADDRESSES, PURCHASES, RECORD_SCHEMA, USERS


def record(spec, offset, key, value):
    return (bytearray(key.encode()), value and bytearray(value.encode()), spec.topic, 0, offset, dt.datetime(2024, 1, 1), 0)


def change(spec, offset, op, row_id, fields="", bare=False):
    image = f'{{"id": "{row_id}"{fields}}}'
    value = '{"payload": {"op": "%s", "ts_ms": %d, "source": {"lsn": %d}, "%s": %s}}' % (
        op, offset, offset, "before" if op == "d" else "after", image)
    return record(spec, offset, f'{{"id": "{row_id}"}}' if bare else f'{{"payload": {{"id": "{row_id}"}}}}', value)


def test_nothing_personal_of_a_deleted_user_remains(spark, scratch):
    log = [
        change(USERS, 1, "c", "1", ', "nome": "Ana"'), change(USERS, 2, "c", "2", ', "nome": "Bia"'),
        change(ADDRESSES, 3, "c", "a", ', "usuario_id": "1", "cidade": "Recife"', bare=True),
        change(ADDRESSES, 4, "c", "b", ', "usuario_id": "1", "cidade": "Natal"'),
        change(ADDRESSES, 5, "u", "b", ', "usuario_id": "2", "cidade": "Natal"'),
        change(PURCHASES, 6, "c", "1", ', "usuario_id": "1"'),
        record(USERS, 7, '{"payload": {"id": "1"}}', '{"nome": "Ana", broken'),
        record(USERS, 8, '{"payload": {"id": "2"}}', '{"nome": "Bia", broken'),
        change(USERS, 9, "d", "1"), record(USERS, 10, '{"id": "1"}', None),
        change(USERS, 11, "d", "3"), change(USERS, 12, "c", "3", ', "nome": "Caio"'),
    ]
    log.append(log[1])
    spark.createDataFrame(log, RECORD_SCHEMA).write.parquet(f"{scratch}/change_log.parquet")
    tables = lake.backfill(spark, scratch, f"{scratch}/lake")
    archive = erase_users(spark, spark.read.parquet(f"{scratch}/change_log.parquet"),
                          spark.read.parquet(f"{scratch}/lake/rejects"), tables, f"{scratch}/after")
    assert sorted(r["offset"] for r in archive.collect()) == [2, 2, 4, 5, 6, 8, 11, 12]
    assert [r["offset"] for r in spark.read.parquet(f"{scratch}/after/rejects").collect()] == [8]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/after/erased").collect()} == {(USERS.topic, 4), (ADDRESSES.topic, 1)}
    addresses = {r["id"]: r for r in tables[ADDRESSES.name].read_all(spark).collect()}
    assert (addresses["a"]["op"], addresses["a"]["usuario_id"], addresses["a"]["cidade"]) == ("d", None, None)
    assert addresses["b"]["cidade"] == "Natal"
    assert sorted((r["id"], r["nome"]) for r in tables[USERS.name].read(spark).collect()) == [("2", "Bia"), ("3", "Caio")]
