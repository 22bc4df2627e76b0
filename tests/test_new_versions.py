"""Keyed state in streams, and the repair of rejected changes; all records are made up for the test."""

import datetime as dt
import uuid

from pyspark.sql import functions as F
from test_merge import BASE_MS, CASES, records, table_view

from tidewater.operators import envelope as env
from tidewater.operators.lake import LakeTable
from tidewater.operators.switched import SwitchedTable
from tidewater.plans import lake, payments
from tidewater.plans.repair import repair_rejects, repaired_text
from tidewater.schemas import PAYMENTS, PURCHASES, RECORD_SCHEMA, USERS


def land(spark, folder, recs):
    recs.select([f.name for f in RECORD_SCHEMA]).coalesce(1).write.mode("append").parquet(folder)


def test_replays_and_late_changes_reach_the_lake_as_no_rows(spark, scratch, monkeypatch):
    recs = records(spark, CASES).persist()
    merged, apply = [], LakeTable.apply

    def counted(self, session, batch, batch_id=None, arrival=None):
        merged.append(sorted((r["id"], r["lsn"]) for r in batch.select("id", "lsn").collect()))
        return apply(self, session, batch, batch_id, arrival)

    monkeypatch.setattr(LakeTable, "apply", counted)
    # The third batch is late, and the fourth repeats the second.
    for batch in (1, 2, 3, 2):
        land(spark, f"{scratch}/log", recs.where(f"batch = {batch}"))
        table = lake.stream_new_versions(spark, f"{scratch}/log", f"{scratch}/lake")
    assert [rows for rows in merged if rows] == [[("1", 5), ("2", 2), ("3", 3)], [("1", 8), ("2", 7), ("3", 9)]]
    assert table_view(spark, table) == [("1", 2, 33), ("2", 1, 26)]


def change(spec, offset, op, ms, image):
    body = '{"payload": {"op": "%s", "ts_ms": %d, "source": {"lsn": %d}, "%s": %s}}' % (
        op, ms, offset, "before" if op == "d" else "after", image)
    return (None, bytearray(body.encode()), spec.topic, 0, offset, dt.datetime(2024, 1, 1), 0)


def test_expired_purchases_do_not_depend_on_the_order_of_arrival(spark, scratch):
    bought = lambda i, n, expires: change(PURCHASES, n, "c", 10, f'{{"id": "{i}", "valor": "5", "expira_em": {expires}}}')
    paid = lambda i, n, ms, status="Pago": change(PAYMENTS, n, "c", ms, f'{{"id": "p{n}", "compra_id": {i}, "status": "{status}"}}')
    log = [bought("in time", 1, 50_000), paid('"in time"', 2, 50), bought("late", 3, 50_000), paid('"late"', 4, 70),
           paid('"late"', 5, 60), bought("never", 6, 50_000), paid('"never"', 7, 20, "Expirado"), bought("open", 8, 100_000),
           bought("no end", 9, "null"), bought("gone", 10, 50_000), change(PURCHASES, 11, "d", 30, '{"id": "gone"}'),
           paid("null", 12, 100)]
    for name, order in (("forth", log), ("back", log[::-1])):
        for part in (order[:5], order[5:], order[:3]):
            land(spark, f"{scratch}/{name}", spark.createDataFrame(part, RECORD_SCHEMA))
            facts = payments.watch_payments(spark, f"{scratch}/{name}", f"{scratch}/{name}-state")
        found = sorted((r["id"], r["paid_late_ms"]) for r in payments.expired_unpaid(facts.all(spark)).collect())
        assert found == [("late", 60), ("never", None)]


def test_repaired_values(spark):
    cases = {'{"payload": {"after": {"idade": " -07 "}}}': '{"payload": {"after": {"idade": -7}}}',
             '{"op": "c", "after": {"idade" : "000"}}': '{"payload":{"op": "c", "after": {"idade" : 0}}}',
             '{"op": "c", "payload": null}': '{"op": "c", "payload": null}',
             r'{"nome": "\"idade\": \"5\"", "idade": "x5"}': r'{"nome": "\"idade\": \"5\"", "idade": "x5"}',
             '{"op"': '{"op"'}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["r"] for r in df.select("t", repaired_text(F.col("t")).alias("r")).collect()} == cases


def test_repairs_rewrite_only_their_own_days_and_only_once(spark, scratch):
    day = 86_400_000
    user = lambda i, age: f'{{"id": "{i}", "idade": {age}}}'
    log = [change(USERS, 1, "c", BASE_MS, user("1", 30)), change(USERS, 2, "c", BASE_MS + day, user("2", 40)),
           change(USERS, 3, "c", BASE_MS + 2 * day, user("3", 50)), change(USERS, 4, "u", BASE_MS + 5, user("1", '"31"')),
           change(USERS, 1, "u", BASE_MS + 5, user("2", '"39"')), change(USERS, 9, "u", BASE_MS + 9, user("1", '"99999999999"'))]
    land(spark, f"{scratch}/log", spark.createDataFrame(log, RECORD_SCHEMA))
    table = SwitchedTable(f"{scratch}/t", USERS, name=f"repaired_{uuid.uuid4().hex[:12]}")
    lake.stream_upsert(spark, f"{scratch}/log", scratch, table=table)
    files = lambda: set(table.read(spark).where("day > 1").inputFiles())
    before = files()
    for _ in range(2):
        repairs = repair_rejects(spark, table, scratch)
        assert [tuple(r) for r in repairs.collect()] == [("1", BASE_MS + 5, 4)]
        assert table_view(spark, table) == [("1", 1, 31), ("2", 2, 40), ("3", 3, 50)]
        assert files() == before
        assert [r["reason"] for r in spark.read.parquet(f"{scratch}/unrepaired").collect()] == ["type_mismatch"]


def test_a_purchase_change_enters_the_state_once(spark):
    log = [change(PURCHASES, i, "c", i, f'{{"id": "{i}"}}') for i in range(3)]
    changes = env.valid_changes(spark.createDataFrame(log, RECORD_SCHEMA), [PURCHASES, PAYMENTS])
    assert [r["kind"] for r in payments.payment_facts(changes).collect()] == ["purchase"] * 3
