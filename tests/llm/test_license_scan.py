"""License scan against plain Python versions of the name search and of the template join."""

import random
import re

from tidewater.llm.license_scan import NAMES, TEMPLATES, scan_licenses, span, template_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_scan(text):
    words = words_of(text)
    places = [(i, label) for name, label in NAMES.items() for i in range(len(words))
              if words[i:i + len(name.split())] == name.split()]
    shares = {}
    for template in TEMPLATES:
        want, length = set(template_words(template.text)), span(template.text)
        for start in range(len(words)):
            stretch = set(words[start:start + length])
            if len(stretch & want) >= 0.8 * len(want) - 1e-9 and stretch >= set(template.needs) and not stretch & set(template.bars):
                shares[template.label] = max(shares.get(template.label, 0), len(stretch & want) / len(want))
    base = {label for _, label in places}
    return (len(words), len(places), min((i for i, _ in places), default=None), max((i for i, _ in places), default=None),
            ",".join(sorted(base)), ",".join(sorted(base | set(shares))),
            1.0 if places else max(shares.values(), default=0.0))


def test_matches_plain_version(documents):
    rng = random.Random(3)
    pool = sorted({w for t in TEMPLATES for w in t.text.split()}) + ["the", "of", "Über", "x\ny", "MIT-License", "cc\x00by", "sa"]
    notices = [t.text for t in TEMPLATES]
    texts = [None, "", "...", "MIT license", "The MIT\nLicense and CC-BY cc by", "All RIGHTS reserved",
             "gnu general public\tlicense, Apache License; apache license", "mit licenses", "licence mit ÀLL rights"]
    texts += notices + [t.upper().replace(" ", "  ") for t in notices]
    texts += [" ".join(rng.sample(t.split(), k=max(1, int(len(t.split()) * rng.uniform(0.6, 1)))) + rng.choices(pool, k=9))
              for t in notices for _ in range(8)]
    texts += ["\n".join(" ".join(rng.choices(pool, k=30)) for _ in range(5)) for _ in range(40)]
    texts += [" ".join(["word"] * rng.randint(0, 150)) + "\n * ".join(["", *t.split()]) + " word" * 99 for t in notices for _ in range(5)]
    rows = scan_licenses(documents(*enumerate(texts), (3, "MIT license"))).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:] == plain_scan(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_wrapped_notices_are_found_and_similar_licenses_told_apart(documents):
    texts = {
        "/*\n * Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software and associated "
        "documentation files (the \"Software\"), to deal\n * in the Software without restriction, including": "mit",
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
        "following conditions\n# are met:": "bsd",
        "Released under the Apache License.": "apache",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "",
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public "
        "License as published by\nthe Free Software Foundation": "",
        "All are here. " + "And so on. " * 20 + "Their rights are reserved.": "",
    }
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(documents(*enumerate(texts))).collect()}
    assert found == dict(enumerate(texts.values()))


def test_empty_table_and_clashing_columns(documents):
    assert scan_licenses(documents((1, "x")).where("false")).count() == 0
    odd = documents((None, "Released under the MIT License.")).selectExpr("*", "1 as row", "2 as word", "3 as label")
    assert [tuple(r)[5:] for r in scan_licenses(odd).collect()] == [("mit", "mit", 1.0)]
