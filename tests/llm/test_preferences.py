"""Preference pairs from small conversations that are made up for the tests."""

from tidewater.llm.preferences import format_preferences

SCHEMA = "pair_id long, side string, turn long, role string, text string"


def formatted(spark, *rows):
    return {r["pair_id"]: r for r in format_preferences(spark.createDataFrame(list(rows), SCHEMA)).collect()}


def test_shared_turns_become_the_prompt(spark):
    both = [(0, "system", "Be brief."), (1, "user", "Hi?")]
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in both]
    rows += [(1, "chosen", 2, "assistant", "Hello."), (1, "rejected", 2, "assistant", "No."),
             (1, "rejected", 3, "user", "Why?"), (1, "rejected", 4, "assistant", "Ünfit."), (1, "chosen", 2, "assistant", "Hello.")]
    r = formatted(spark, *rows)[1]
    assert r["shared_turns"] == 2
    assert r["prompt"] == "<|system|>\nBe brief.<|end|>\n<|user|>\nHi?<|end|>\n"
    assert r["chosen"] == "<|assistant|>\nHello.<|end|>\n"
    learned = lambda side: [r[side][s["start"]:s["end"]] for s in r[side + "_spans"]]
    assert learned("chosen") == ["Hello.<|end|>\n"]
    assert learned("rejected") == ["No.<|end|>\n", "Ünfit.<|end|>\n"]


def test_odd_pairs(spark):
    rows = [(1, "chosen", 0, "user", "a"), (1, "rejected", 0, "user", "a"),
            (2, "chosen", 0, "user", "a"), (2, "chosen", 1, "assistant", "b"),
            (3, "chosen", 0, "user", "a"), (3, "rejected", 0, "user", "a"), (3, "rejected", 1, "assistant", None),
            (None, None, None, None, None)]
    got = formatted(spark, *rows)
    assert (got[1]["chosen"], got[1]["rejected"], got[1]["shared_turns"]) == ("", "", 1)
    assert got[2]["prompt"] == "" and got[2]["rejected"] == "" and got[2]["chosen"].count("<|end|>") == 2
    assert got[3]["chosen"] == "" and got[3]["rejected"] == "<|assistant|>\n<|end|>\n"
    assert got[None]["chosen"] == ""
    df = spark.createDataFrame(rows, SCHEMA)
    assert format_preferences(df.where("false")).count() == 0
    assert format_preferences(df.selectExpr("*", "1 as c", "2 as r", "3 as prompt")).count() == 4
