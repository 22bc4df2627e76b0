"""Whole jobs on small tables, with the results worked out by hand.

All rows are made up for the test, broken records included.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from test_merge import CASES, records

from tidewater.operators.capture import apply_diff
from tidewater.plans import capture, changes, lake
from tidewater.schemas import RECORD_SCHEMA, USERS

DAY = 86_400_000
EXPORT = ", ".join(f"{c} string" for c in USERS.columns)


def write_log(spark, folder, cases, broken=(b'{"payload": {"op": "u"',), first_batches=1):
    """A change log whose first batches arrive in January and the others in March."""
    late = F.col("batch") > first_batches
    log = records(spark, cases).withColumn(
        "timestamp", F.when(late, F.lit(dt.datetime(2024, 3, 2))).otherwise(F.lit(dt.datetime(2024, 1, 5))))
    log = log.select(*[F.col(f.name).cast(f.dataType) for f in RECORD_SCHEMA])
    bad = [(bytearray(b'{"id":"9"}'), bytearray(v), USERS.topic, 0, 1000 + i, dt.datetime(2024, 1, 5), 0)
           for i, v in enumerate(broken)]
    log.unionByName(spark.createDataFrame(bad, RECORD_SCHEMA)).write.parquet(f"{folder}/change_log.parquet")


def write_export(spark, folder, name, *rows):
    """An export of ``(id, nome, idade)`` rows."""
    full = [tuple({"id": i, "nome": n, "idade": a}.get(c) for c in USERS.columns) for i, n, a in rows]
    spark.createDataFrame(full, EXPORT).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def log(spark, scratch):
    write_log(spark, scratch, [*CASES, (1, 9, "c", "4", 40, 2 * DAY)])
    return scratch


@pytest.mark.parametrize("compat,reasons", [(True, {"delete_not_applied": 1, "not_json": 1}), (False, {"not_json": 1})])
def test_day_batches_store_what_they_reject(spark, log, compat, reasons):
    tables = []
    for one_by_one in (False, True):
        root = f"{log}/{one_by_one}"
        table = lake.replay_day_batches(spark, log, lake.users_table(root, compat), root, one_by_one)
        tables.append(sorted(map(tuple, table.read(spark).collect()), key=repr))
        assert Counter(r["reason"] for r in spark.read.parquet(f"{root}/rejects").collect()) == reasons
    assert tables[0] == tables[1]


def test_a_later_batch_rewrites_only_the_days_it_touches(spark, log):
    # User 1 moves to the second day, user 2 changes on the first, user 3 goes, user 4 stays as it is.
    assert sorted((r["day"], r["rows"], r["rewritten"]) for r in lake.partitioned_write(spark, log).collect()) == \
        [(1, 1, True), (2, 1, True), (3, 1, False)]


def test_backfill_counts_live_deleted_and_rejected(spark, log):
    found = {r["source_table"]: tuple(r)[1:] for r in lake.cdc_backfill_all_tables(spark, log).collect()}
    assert found == {"usuario.usuario": (3, 1, 1), "usuario.endereco": (0, 0, 0), "compras.compras": (0, 0, 0),
                     "compras.pagamento": (0, 0, 0)}


def test_unknown_fields_are_counted_in_both_images(spark, scratch):
    write_log(spark, scratch, CASES[:1], broken=[
        b'{"payload": {"op": "u", "ts_ms": 7, "before": null, "after": {"id": "1", "apelido": "x"}}}',
        b'{"op": "u", "ts_ms": 5, "before": {"id": "1", "apelido": "y"}, "after": {"id": "1", "apelido": "x"}}',
        b'{"payload": {"op": "u"'])
    assert [tuple(r) for r in changes.unknown_fields_report(spark, scratch).collect()] == [(USERS.topic, "apelido", 2, 5, 7)]


def test_snapshot_diff_turns_the_old_export_into_the_new_one(spark, scratch):
    write_export(spark, scratch, "usuario_prev", ("1", "Ana", "30"), ("2", "Bia", None), ("3", "Caio", "22"), (None, "x", "1"),
                 ("5", "Eva", "50"), ("6", "Gil", "60"), ("6", "Gil", "61"))
    write_export(spark, scratch, "usuario", ("1", "Ana", " 30"), ("2", "Bia", None), ("2", "Bia", None), ("4", "Davi", "41"),
                 ("5", None, "51"), ("6", "Gil", "60"))
    events = capture.snapshot_diff(spark, scratch)
    assert sorted(map(tuple, events.collect())) == [
        ("1", "u", ["idade"]), ("3", "d", []), ("4", "c", []), ("5", "u", ["nome", "idade"])]
    old, new = [spark.read.parquet(f"{scratch}/{name}.parquet").where("id <> '6'").distinct() for name in ("usuario_prev", "usuario")]
    assert sorted(map(tuple, apply_diff(old, events, new, "id").collect()), key=repr) == sorted(map(tuple, new.collect()), key=repr)


def test_reconciliation_names_missing_extra_and_differing_users(spark, log):
    write_export(spark, log, "usuario", ("1", "n1", " 33"), ("2", "Bia", "27"), ("3", "n3", "22"), ("3", "n3", "22"))
    assert sorted(map(tuple, capture.reconcile_export_with_lake(spark, log).collect())) == [
        ("2", "differs", ["nome", "idade"]), ("3", "only_export", []), ("4", "only_lake", [])]


def test_queries_reach_every_table_of_the_folder(spark, log):
    spark.range(3).write.parquet(f"{log}/extra.parquet")
    found = lake.lake_sql(spark, log, "SELECT u.id, e.n FROM lake_usuarios u CROSS JOIN (SELECT count(*) AS n FROM extra) e")
    assert sorted(map(tuple, found.collect())) == [("1", 3), ("2", 3), ("4", 3)]


def test_a_second_export_returns_only_its_own_users(spark, scratch):
    write_export(spark, f"{scratch}/one", "usuario", ("1", "a", "30"), ("2", "b", " 31"), (None, "c", "1"))
    write_export(spark, f"{scratch}/two", "usuario", ("2", "b", "31"), ("3", "d", "x"), ("4", "e", "1"), ("4", "f", "1"))
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    load = lambda name, now: {r["id"]: (r["idade"], r["created_at"], r["updated_at"]) for r in capture.insert_rows(
        spark, f"{scratch}/{name}", now, "loads", "people").collect()}
    assert load("one", first) == {"1": (30, first, first), "2": (31, first, first)}
    assert load("two", second) == {"2": (31, first, first), "3": (None, second, second)}
    assert load("one", second) == {"1": (30, first, first), "2": (31, first, first)}


def test_unknown_fields_are_counted_in_readable_records_only(spark, scratch):
    value = b'{"payload": {"op": "u", "ts_ms": %d, "after": {"id": "1", "apelido": "x"}}}'
    write_log(spark, scratch, [], broken=(value % 5, value % 3, value % 1 + b" rest", b'{"op": "c", "ts_ms": 9, "before": {"x": 1}}'))
    assert sorted(map(tuple, changes.unknown_fields_report(spark, scratch).collect())) == [
        (USERS.topic, "apelido", 2, 3, 5), (USERS.topic, "x", 1, 9, 9)]
