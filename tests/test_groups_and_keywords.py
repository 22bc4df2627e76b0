"""Groups of tied ids and keyword scores against plain versions; all rows are made up for the test."""

import math
import random
import re

import pytest
from tidewater.operators.components import sharing_groups


def test_groups_follow_chains_of_any_length(spark):
    rng = random.Random(5)
    held = [(str(i), f"chain {i + d}") for i in range(40) for d in (0, 1)]
    held += [(f"u{rng.randrange(300)}", f"v{rng.randrange(250)}") for _ in range(260)]
    held += [(f"w{i}", "everyone") for i in range(500)] + [("alone", "own"), ("none", None), (None, "own"), held[0]]
    groups = {i: {i} for i, v in held if i is not None}
    holders = {}
    for i, v in held:
        if i is not None and v is not None and groups[i] is not groups[holders.setdefault(v, i)]:
            joined = groups[i] | groups[holders[v]]
            groups.update(dict.fromkeys(joined, joined))
    expected = {(i, min(g), len(g)) for i, g in groups.items() if len(g) > 1}
    found = sharing_groups(spark.createDataFrame(held, "id string, value string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_nothing_shared_gives_no_groups(spark):
    assert sharing_groups(spark.createDataFrame([("a", "x"), ("b", "y")], "id string, value string")).collect() == []
