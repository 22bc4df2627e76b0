"""Looking back bucket by bucket agrees with a window over whole groups."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import with_max_before, with_previous


def _rows(spark):
    # Made-up rows: one hot group with most rows, small groups, ties in the order column.
    data = [("hot", i // 3, (i * 37) % 101) for i in range(600)]
    data += [(f"g{j}", t, (j * 7 + t) % 13) for j in range(40) for t in range(5)]
    data += [("tie", 1, 5), ("tie", 1, 9), ("tie", 2, 1)]
    return spark.createDataFrame(data, "g string, t bigint, v bigint")


def test_previous_matches_lag(spark):
    df = _rows(spark).dropDuplicates(["g", "t"])
    got = {(r["g"], r["t"]): r["prev_v"] for r in with_previous(df, ["g"], ["t"], ["v"], F.floor(F.col("t") / 7)).coalesce(1).collect()}
    w = Window.partitionBy("g").orderBy("t")
    want = {(r["g"], r["t"]): r["p"] for r in df.select("g", "t", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


def test_max_before_matches_range_window(spark):
    df = _rows(spark)
    got = sorted((r["g"], r["t"], r["v"], r["max_first_before"])
                 for r in with_max_before(df, ["g"], "t", ["v"], F.floor(F.col("t") / 7)).collect())
    w = Window.partitionBy("g").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    want = sorted((r["g"], r["t"], r["v"], r["m"]) for r in df.select("g", "t", "v", F.max("v").over(w).alias("m")).collect())
    assert got == want


@pytest.mark.parametrize("look_back", [
    lambda df: with_previous(df, ["g"], ["t"], ["v"], F.floor(F.col("t") / 7)),
    lambda df: with_max_before(df, ["g"], "t", ["v"], F.floor(F.col("t") / 7))])
def test_bucket_summaries_are_not_broadcast(spark, look_back):
    # The input looks small to the planner, as compressed tables do.
    plan = look_back(_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
