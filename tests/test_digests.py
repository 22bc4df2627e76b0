"""Snapshot diffs that join only the ranges of keys whose digests differ."""

import random

import pytest

from tidewater.operators import capture


@pytest.mark.parametrize("splitting,most", [(10**6, 50_000), (20, 50_000), (20, 3)])
def test_diff_joins_only_differing_ranges(spark, monkeypatch, splitting, most):
    monkeypatch.setattr(capture, "DIGEST_BITS", 4)
    monkeypatch.setattr(capture, "WORTH_SPLITTING", splitting)
    monkeypatch.setattr(capture, "MOST_RANGES", most)
    rng = random.Random(5)
    old = {str(i): (rng.choice(["a", None]), rng.randrange(9)) for i in range(2000)}
    new = dict(old) | {"7": ("b", old["7"][1]), "x": (None, None), "9": (old["9"][0], None)}
    del new["11"]
    frame = lambda rows: spark.createDataFrame([(k, *v) for k, v in rows.items()], "key string, a string, b int")
    found = {r["id"]: (r["op"], r["changed"]) for r in capture.diff(frame(old), frame(new), "key", ["a", "b"]).collect()}
    assert found == {"7": ("u", ["a"]), "9": ("u", ["b"]), "x": ("c", []), "11": ("d", [])}
    rows = frame(old).withColumnRenamed("key", "id")
    bits, ranges = capture.differing_ranges(rows, frame(new).withColumnRenamed("key", "id"), ["a", "b"])
    left = capture.in_ranges(rows, bits, ranges).count()
    assert left <= (20 if (splitting, most) == (20, 50_000) else 4 * 2000 / 16 * 1.5 if most > 3 else 2000)
    assert capture.diff(frame(old), frame(old), "key", ["a", "b"]).count() == 0
