"""The list of orphans after changes in any order and batching, and copies of a table that keeps changing."""

import random

import pytest

from tidewater.operators.orphans import OrphanList
from tidewater.operators.range_copy import copy_ranges, key_ranges, settle, within

CHANGE = ("source_table string, id string, op string, ts_ms long, lsn long, after_endereco struct<usuario_id string>, "
          "after_compras struct<usuario_id string>, after_pagamento struct<compra_id string>")
CHILDREN = {"usuario.endereco": ("endereco.usuario_id", "usuario.usuario"), "compras.compras": ("compras.usuario_id", "usuario.usuario"),
            "compras.pagamento": ("pagamento.compra_id", "compras.compras")}


def full_audit(changes):
    now = {}
    for table, key, op, ts, lsn, *refs in sorted(changes, key=lambda c: c[3:5]):
        now[table, key] = op, ts, next((r[0] for r in refs if r), None)
    out = set()
    for (table, key), (op, ts, ref) in now.items():
        if op != "d" and table in CHILDREN and ref is not None:
            relation, parent = CHILDREN[table]
            parent_op, parent_ts, _ = now.get((parent, ref), (None, None, None))
            if parent_op in (None, "d"):
                out.add((relation, key, ref, ts, parent_ts))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_changes_gives_the_full_audit(spark, scratch, seed):
    rng, changes = random.Random(seed), []
    for lsn in range(60):
        table = rng.choice(["usuario.usuario", *CHILDREN])
        op, ref = rng.choice("cuud"), rng.choice(["1", "2", "3", None])
        refs = [(ref,) if op != "d" and table == t else None for t in CHILDREN]
        changes.append((table, str(rng.randrange(1, 5)), op, rng.randrange(50), lsn, *refs))
    rng.shuffle(changes)
    orphans, seen = OrphanList(scratch), []
    for at in range(0, 60, 15):
        batch = changes[at:at + 15]
        seen += batch
        for _ in range(1 + (at == 15)):                # one batch comes twice
            orphans.update(spark, spark.createDataFrame(batch, CHANGE))
        assert {tuple(r) for r in orphans.read(spark).collect()} == full_audit(seen)


def test_a_copy_during_changes_equals_one_at_rest(spark, scratch):
    rng = random.Random(3)
    changes = [(str(rng.randrange(40)), f"v{lsn}", rng.choice("cuuud"), rng.randrange(100), lsn) for lsn in range(300)]
    log = spark.createDataFrame(changes, "id string, nome string, op string, ts_ms long, lsn long")
    table = lambda ms: {c[0]: c for c in sorted((c for c in changes if c[3] <= ms), key=lambda c: c[3:])}
    reads = []

    def read(number, low, high):
        reads.append(number)
        if len(reads) == 3:
            raise RuntimeError("made up for the test: the source is gone")
        rows = [c for c in table(50 + 9 * number).values() if c[2] != "d"]
        return spark.createDataFrame(rows, log.schema).where(within("id", low, high))
    ranges = key_ranges(log.select("id"), 4)
    assert len(ranges) == 4 and ranges[0][0] is None and ranges[-1][1] is None
    with pytest.raises(RuntimeError):
        copy_ranges(spark, read, ranges, scratch)
    copied = copy_ranges(spark, read, ranges, scratch)
    assert reads == [0, 1, 2, 2, 3]
    found = {tuple(r) for r in settle(copied, log.where("ts_ms >= 50")).collect()}
    assert found == {(*c, c[3] >= 50) for c in table(100).values() if c[2] != "d"}
    assert key_ranges(log.select("id").where("false"), 4) == [(None, None)]
