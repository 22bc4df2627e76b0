"""Changes delivered after their key's delete are found without copying the deletes to every executor."""

from tidewater.plans.changes import _older_but_later


def test_deletes_are_merged_by_key(spark):
    # Made-up changes: user 1 gets one late change, user 2 none.
    changes = spark.createDataFrame([("1", 5, 5, "u", 1), ("1", 6, 6, "u", 9), ("1", 7, 7, "d", 8), ("2", 1, 1, "u", 1), ("2", 2, 2, "d", 2)],
                                    "id string, ts_ms long, lsn long, op string, delivered long")
    found = _older_but_later(changes.where("op = 'd'"), changes, ["id"])
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [(r["id"], r["delete_ts_ms"], r["late_changes"], r["last_delivered"]) for r in found.collect()] == [("1", 7, 1, 9)]
