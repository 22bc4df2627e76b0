"""Readers of a table whose days are switched in the catalog; all rows are made up for the test."""

import uuid

import pytest
from test_merge import CASES, lake_rows, records, table_view

from tidewater.operators.switched import SwitchedTable
from tidewater.schemas import USERS


@pytest.fixture
def table(scratch):
    return SwitchedTable(f"{scratch}/t", USERS, name=f"switched_{uuid.uuid4().hex[:12]}")


def test_a_reader_sees_each_day_old_or_new(spark, table, monkeypatch):
    rows = lake_rows(records(spark, [*CASES, (2, 10, "u", "4", 41, 5000), (1, 9, "c", "4", 40, 2 * 86_400_000)])).persist()
    by_day = lambda: {day: sorted(r[1:] for r in view if r[0] == day) for view in [
        [(r["day"], r["id"], r["idade"]) for r in table.read(spark).collect()]] for day in (1, 2, 3)}
    table.apply(spark, rows.where("batch = 1"), 1)
    old = by_day()
    planned = table.read(spark)
    planned.collect()
    seen = []
    switch = SwitchedTable._switch

    def watched(self, *args):
        seen.append(by_day())
        switch(self, *args)
        seen.append(by_day())

    with monkeypatch.context() as m:
        m.setattr(SwitchedTable, "_switch", watched)
        table.apply(spark, rows.where("batch = 2"), 2)
    new = by_day()
    assert new != old and len(seen) >= 4
    assert all(view[day] in (old[day], new[day]) for view in seen for day in view)
    # A scan that was planned before the rewrite still finds its files.
    assert sorted(r["id"] for r in planned.collect()) == sorted(i for day in old.values() for i, _ in day)


def test_switched_days_hold_what_the_merges_give(spark, table):
    rows = lake_rows(records(spark, CASES)).persist()
    for b in (1, 2, 2, 3):
        table.apply(spark, rows.where(f"batch = {b}"), b)
    assert table_view(spark, table) == [("1", 2, 33), ("2", 1, 26)]


def test_a_switch_cut_short_is_finished_by_the_next_write(spark, table, monkeypatch):
    rows = lake_rows(records(spark, CASES)).persist()
    table.apply(spark, rows.where("batch = 1"), 1)

    def lost(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(SwitchedTable, "_switch", lost)
        with pytest.raises(RuntimeError, match="lost"):
            table.apply(spark, rows.where("batch = 2"), 2)
    assert len(table_view(spark, table)) == 3
    table.apply(spark, rows.where("batch = 3"), 3)
    assert table_view(spark, table) == [("1", 2, 33), ("2", 1, 26)]


def test_a_forgotten_catalog_entry_is_an_error(spark, table):
    table.apply(spark, lake_rows(records(spark, CASES)), 1)
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(RuntimeError, match="does not know"):
        table.exists(spark)
