"""Quality counts against a plain Python version, and the boilerplate rule on small hand-made hosts."""

import random
import re

from tidewater.llm.line_quality import clean_documents, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_version(documents):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "a a a a", "é ß é ß é ß", "x\n\nx\n x\n#*|<"]
    texts += [" ".join(rng.choice("abcd") + rng.choice(["", "\n", "\t"]) for _ in range(rng.randint(1, 120)))
              for _ in range(60)]
    texts += [f"{i} {i + 1} {i + 2} {i + 3}" for i in range(100)]
    texts.append(" ".join(rng.choice("abcdefghijklmnop") for _ in range(5000)))
    rows = {r["doc_id"]: r for r in judge_documents(documents(*enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text)
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])


def prose(seed, lines=6):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(12)) for _ in range(lines)]


def test_boilerplate_goes_and_depleted_documents_are_rejected(documents):
    menu = [f"menu {k} home news contact imprint search login help about terms privacy jobs" for k in range(9)]
    rows = [(i, "\n".join(prose(i) + ["  Subscribe to our NEWSLETTER\r"]), "en", "a") for i in range(20)]
    rows += [(100 + i, "\n".join(menu + prose(500 + i, 1)), "en", "a") for i in range(20)]
    rows += [(200, "\n".join(prose(900) + ["subscribe to our newsletter"]), "en", "b")]
    docs = documents(*rows)
    kept = {r["doc_id"] for r in judge_documents(docs).where("kept").collect()}
    assert kept == {*range(20), 200}
    clean = {r["doc_id"]: r for r in clean_documents(docs).collect()}
    assert clean[3]["text"] == "\n".join(prose(3)) and clean[3]["n_chars"] == len(clean[3]["text"])
    assert clean[200]["text"].endswith("newsletter")


def test_copies_of_a_document_are_not_boilerplate(documents):
    text = "\n".join(prose(7))
    docs = documents(*[(i, text) for i in range(40)], *[(i, text) for i in range(3)], (None, text, None, None))
    assert judge_documents(docs).where("kept").count() == 44
    assert clean_documents(docs).where("doc_id is null").count() == 1


def test_documents_that_are_mostly_boilerplate_are_rejected_but_one(documents):
    for host in range(6):
        shared = prose(5000 + host, 10)
        docs = documents(*[(i, "\n".join(shared + prose(100 * host + i, 2)), "en", f"h{host}") for i in range(40)])
        found = judge_documents(docs).collect()
        assert not any(r["base_failed"] for r in found)
        assert sum(r["kept"] for r in found) == 1 and sum(len(r["removed_lines"] or []) == 10 for r in found) == 39


def test_a_text_copied_with_small_changes_does_not_vanish(documents):
    def changed(text, i):
        return [line + f" v{i}" if k == i % len(text) else line for k, line in enumerate(text)]
    footer = prose(1, 1)
    texts = {100 * a + i: "\n".join(changed(prose(70 + a, 8), i) + footer) for a in range(3) for i in range(40)}
    kept = {r["doc_id"] for r in judge_documents(documents(*texts.items())).where("kept").collect()}
    assert {i // 100 for i in kept} == {0, 1, 2}


def test_a_footer_goes_though_one_of_its_documents_is_copied_often(documents):
    text = lambda i: "\n".join(prose(i) + ["all about our newsletter"])
    docs = documents(*[(i, text(i)) for i in range(100)], *[(100 + i, text(0)) for i in range(1000)])
    clean = clean_documents(docs)
    assert clean.count() == 1100 and clean.where("text like '%newsletter%'").count() == 0


def test_empty_table_and_extra_columns(documents):
    assert judge_documents(documents((1, "x")).where("false")).count() == 0
    odd = documents((1, "\n".join(prose(1)))).selectExpr("*", "1 as row", "2 as line", "3 as host", "4 as kept")
    assert clean_documents(odd).columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert clean_documents(odd).count() == 1
