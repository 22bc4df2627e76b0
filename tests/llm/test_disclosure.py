"""Value patterns against their plain regular expressions, and revealing words in a made-up corpus.

All addresses and numbers here are made up for the tests.
"""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm.disclosure import find_disclosures, find_values, redact, sanitised_documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def passes(kind, text):
    digits = re.sub(r"[^0-9]", "", text)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in text.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="0123459a@.+- ()_é", max_size=60) | st.from_regex(r"(4[0-9 -]{12,20}|[0-9.]{7,20}|\+[0-9() .-]{9,20}|[a.@_]{5,12}){1,3}"))
def test_values_match_the_plain_patterns(text):
    expected = [(kind, *m.span()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if passes(kind, m[0])]
    assert find_values(text) == expected


def test_long_runs_take_linear_time():
    assert find_values("1" * 200_000 + "." * 1000 + "a." * 100_000 + "@" * 1000 + "+1 " * 10_000) == []


def test_redaction():
    assert redact("Mail ann.b@x.org or Bob 42 now", "email:5:16,term:20:23,removed:24:26") == "Mail <EMAIL> or <NAME>  now"


def test_words_that_give_a_value_away(documents):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "grass", "light", "north"]) + str(rng.randrange(5)) for _ in range(n))
    rows = [(i, filler(30)) for i in range(60)]
    rows += [(100 + i, f"{filler(9)} Zebulon writes from zed@example.org about {filler(9)}") for i in range(6)]
    copied = f"{filler(9)} Quentin quotes quill@example.org about {filler(9)}"
    rows += [(200 + i, copied) for i in range(6)] + [(300, None), (None, ""), (300, None)]
    docs = documents(*rows).selectExpr("*", "1 as row", "2 as term", "3 as value")
    found = find_disclosures(docs).collect()
    assert len(found) == len(rows)
    assert all(r["n_email"] == (r["doc_id"] is not None and 100 <= r["doc_id"] < 300) for r in found)
    assert not any(r["spans"] for r in found if r["doc_id"] is None or r["doc_id"] < 100 or r["doc_id"] == 300)
    clean = {r["doc_id"]: r["text"] for r in sanitised_documents(docs).collect()}
    assert "Zebulon" not in clean[103] and "zed@" not in clean[103] and "<EMAIL>" in clean[103]
    assert clean[204] == copied.replace("quill@example.org", "<EMAIL>") and clean[5] == rows[5][1]
    assert find_disclosures(docs.where("false")).count() == 0


def test_revealing_words_go_from_the_whole_document(documents):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice(["river", "stone", "cloud", "grass"]) + str(rng.randrange(5)) for _ in range(n))
    rows = [(i, filler(30)) for i in range(60)]
    rows += [(100 + i, f"Notes of Zebulon\n{filler(40)} Zebulon writes from zed@example.org about {filler(40)}\nZEBULON.") for i in range(20)]
    rows += [(200, f"Zebulon\n{filler(40)} zed@example.org")]
    clean = {r["doc_id"]: r["text"] for r in sanitised_documents(documents(*rows)).collect()}
    assert not [i for i, text in clean.items() if "zeb" in text.lower() or "zed@" in text]
    assert clean[5] == rows[5][1] and clean[200].endswith("<EMAIL>")
