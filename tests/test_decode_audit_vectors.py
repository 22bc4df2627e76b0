"""Decoding reasons, export audits and vector search on small made-up rows."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.operators import audit, capture, exports
from tidewater.operators import envelope as env
from tidewater.schemas import USERS

ROW = {"id": "7", "nome": "Ana", "sobrenome": "Lima", "idade": 30, "telefone": "+1", "email": "a@x",
       "created_at": 1704067200000000, "updated_at": 1704067200000000}


def _record(spark, values):
    ts = dt.datetime(2024, 1, 2)
    rows = [(b'{"id":"7"}', None if v is None else v.encode(), USERS.topic, 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")


def _wrapped(payload):
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def test_reject_reasons(spark):
    # Made-up change values: one good, one per reject reason, and a tombstone.
    good = {"before": None, "after": ROW, "source": {"lsn": 5, "ts_ms": 1}, "op": "c", "ts_ms": 10}
    delete = {"before": {"id": "7"}, "after": None, "source": {"lsn": 6}, "op": "d", "ts_ms": 11}
    values = [
        _wrapped(good), _wrapped(delete), None, _wrapped(good)[:40], json.dumps(good),
        _wrapped(dict(good, op="x")), _wrapped(dict(good, after=dict(ROW, idade="x"))),
        _wrapped(dict(good, after=dict(ROW, idade=2147483648))),
        _wrapped(dict(good, after=dict(ROW, id=None))), "[1, 2]",
        _wrapped(dict(good, after=dict(ROW, apelido="extra"))),
    ]
    got = {r["offset"]: (r["reason"], r["id"], r["op"]) for r in env.decode_changes(_record(spark, values), [USERS]).collect()}
    assert got[0] == (None, "7", "c")
    assert got[1] == (None, "7", "d")
    assert got[2][0] is None
    assert got[3][0] == "not_json"
    assert got[4][0] == "no_envelope"
    assert got[5][0] == "bad_op"
    assert got[6][0] == "type_mismatch"
    assert got[7][0] == "type_mismatch"
    assert got[8][0] == "null_key"
    assert got[9][0] == "not_json"
    assert got[10] == (None, "7", "c")
    valid = env.valid_changes(_record(spark, values), [USERS])
    assert sorted(r["offset"] for r in valid.collect()) == [0, 1, 10]


def test_validity_follows_the_declared_json_types(spark):
    # Made-up change values, each off in one way.
    good = {"before": None, "after": ROW, "source": {"lsn": 5, "ts_ms": 1}, "op": "c", "ts_ms": 10}
    cases = [
        (_wrapped(dict(good, after=dict(ROW, nome=5))), "type_mismatch"),
        (_wrapped(dict(good, after=dict(ROW, email=True))), "type_mismatch"),
        (_wrapped(dict(good, after=dict(ROW, email={"a": 1}))), "type_mismatch"),
        (_wrapped(dict(good, after=dict(ROW, nome='"nome": 5'))), None),
        (_wrapped(dict(good, after=dict(ROW, other={"nome": 5}))), None),
        (_wrapped(dict(good, source={"lsn": "x"})), None),
        (_wrapped(good) + " rest", "not_json"), (_wrapped(good) * 2, "not_json"), ("", "not_json"),
        (_wrapped(good) + " \n", None), (json.dumps({"payload": None}), "no_envelope"),
    ]
    got = env.decode_changes(_record(spark, [v for v, _ in cases]), [USERS]).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [reason for _, reason in cases]


def test_topics_without_a_declared_table_are_checked_too(spark):
    # Made-up records of a topic that no table is declared for.
    good = {"before": None, "after": {"id": "1"}, "op": "c", "ts_ms": 10}
    values = [_wrapped(good), "{", _wrapped(dict(good, op="z")), _wrapped(dict(good, after={}))]
    found = env.rejects(_record(spark, values).withColumn("topic", F.lit("a.b.c"))).collect()
    assert {r["offset"]: r["reason"] for r in found} == {1: "not_json", 2: "bad_op", 3: "null_key"}


def test_encode_then_decode_gives_the_row_back(spark):
    # Made-up users, one with nulls in every optional field.
    rows = spark.createDataFrame([
        ("1", "Ana", None, 30, None, "a@x", 1, 2), ("2", None, None, None, None, None, None, None)],
        USERS.row)
    enc = capture.encode(capture.snapshot_changes(rows, USERS), USERS)
    recs = enc.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                      "topic", "partition", F.lit(0).cast("bigint").alias("offset"),
                      F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back = env.valid_changes(recs, [USERS]).select("after_usuario.*")
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in rows.collect())
    parts = {r["key"]: r["partition"] for r in enc.collect()}
    assert set(parts.values()) <= {0, 1, 2}


def test_audits_on_small_exports(spark):
    ids = spark.createDataFrame([("1",), ("1",), ("2",), (None,)], "id string")
    pk = {(r["id"], r["rows"]) for r in audit.primary_key(ids, "t").collect()}
    assert pk == {("1", 2), (None, 1)}
    parent = spark.createDataFrame([("1",)], "id string")
    child = spark.createDataFrame([("1",), ("9",), (None,)], "usuario_id string")
    fk = [(r["missing_key"], r["rows"]) for r in audit.foreign_key(child, "usuario_id", parent, "id", "c.u").collect()]
    assert fk == [("9", 1)]
    st = spark.createDataFrame([("Pago",), ("pago",), (None,)], "status string")
    av = [(r["value"], r["rows"]) for r in audit.allowed_values(st, "p", "status", ["Pago", "Rejeitado", "Expirado"]).collect()]
    assert av == [("pago", 1)]
    text = spark.createDataFrame([("é" * 255, "30", "2024-01-01 00:00:00"), ("a" * 256, "x", "2024-01-01T00:00:00Z"),
                                  (None, "2147483648", "01/02/2024 00:00:00"), ("b", None, "2024-01-01 00:00:00.1234567")],
                                 "nome string, idade string, created_at string")
    found = sorted((r["column_name"], r["rule"], r["value"][:5]) for r in
                   audit.types(text, "usuario", ["idade"], ["created_at"]).collect())
    assert found == [("created_at", "timestamp", "01/02"), ("created_at", "timestamp", "2024-"),
                     ("created_at", "timestamp", "2024-"), ("idade", "integer", "21474"), ("idade", "integer", "x"),
                     ("nome", "length", "aaaaa")]


def test_export_acceptance(spark):
    # Made-up export rows: an exact copy, a conflicting id and a null id.
    ex = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", "b"), ("2", "c"), (None, "d")], "id string, nome string")
    assert [tuple(r) for r in exports.accepted(ex).collect()] == [("1", "a")]
    assert sorted(r["reason"] for r in exports.rejected(ex).collect()) == ["conflicting_rows", "conflicting_rows", "null_id"]


def _brute(q, c, k):
    out = {}
    for qid, qv in q:
        if qv is None:
            continue
        cand = [(float(np.sum((np.array(qv, dtype=np.float64) - np.array(cv, dtype=np.float64)) ** 2)), ck)
                for ck, cv in c if cv is not None and len(cv) == len(qv)]
        out[qid] = sorted(cand)[:k]
    return out


def test_mistyped_text_in_bare_payloads_and_before_images(spark):
    # Made-up change values whose text fields hold numbers, lists or escaped quotes.
    good = {"before": None, "after": ROW, "source": {"lsn": 5, "ts_ms": 1}, "op": "u", "ts_ms": 10}
    cases = [
        (_wrapped(dict(good, before=dict(ROW, nome=[1]))), "type_mismatch"),
        (_wrapped(dict(good, after=dict(ROW, id=7, nome='"id":"7"'))), "type_mismatch"),
        (_wrapped(dict(good, after=dict(ROW, telefone="12.50", nome="true", email="{}"))), None),
        (_wrapped(dict(good, after=dict(ROW, telefone="", nome="\\\"ü\n", email=None))), None),
        (_wrapped(dict(good, after=dict(ROW, created_at="1"))), "type_mismatch"),
    ]
    got = env.decode_changes(_record(spark, [v for v, _ in cases]), [USERS]).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [reason for _, reason in cases]
    assert tuple(got[2]["after_usuario"])[:6] == ("7", "true", "Lima", 30, "12.50", "{}")
    assert got[3]["after_usuario"]["nome"] == "\\\"ü\n" and got[3]["after_usuario"]["email"] is None
