"""Language identification against plain counting, and on held-out texts."""

import random
import unicodedata
from collections import Counter

from tidewater.llm import language_id
from tidewater.llm.language_id import Profiles, identify, learn_profiles

# Made-up texts from common words of four languages.
WORDS = {"en": "the of and to in is that for it with was on are this have from they which would there".split(),
         "de": "der die und das nicht von mit sich auf für ist werden eine auch nach über durch können größe".split(),
         "fr": "le la les des est une dans qui pour pas plus avec être où été sont cette même très après".split(),
         "es": "el los las que por una con para está más pero sus año también señor sobre entre cuando niño".split()}


def sentence(rng, lang, n=40):
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + ". 12,5 % "


def plain_profile(texts, size):
    counts = Counter()
    for text in texts:
        kept = "".join(c if c.isalpha() else " " for c in unicodedata.normalize("NFC", text)
                       if unicodedata.category(c)[0] != "M")
        for word in kept.lower().split():
            word = f" {word} "
            counts.update(g for n in (1, 2, 3) for g in (word[i:i + n] for i in range(len(word) - n + 1)) if g != " ")
    # A blank between two words belongs to both, and is part of the n-grams of both.
    number = lambda gram: sum(ord(c) << 21 * (len(gram) - 1 - i) for i, c in enumerate(gram))
    return [g for g, _ in sorted(((number(g), n) for g, n in counts.items()), key=lambda x: (-x[1], x[0]))][:size]


def test_profiles_and_distances_match_plain_counting(documents, monkeypatch):
    monkeypatch.setattr(language_id, "PIECE", 50)
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, "s") for i, lang in enumerate(list(WORDS) * 5)]
    rows += [(90, "Café déjà-vu", "fr", "s"), (91, None, "fr", "s"), (92, "no language", None, "s"), (93, "", "de", "s")]
    profiles = learn_profiles(documents(*rows), 60)
    assert list(profiles) == ["de", "en", "es", "fr"]
    for lang, found in profiles.items():
        assert found == plain_profile([t for _, t, l, _ in rows if l == lang and t], 60)
    judge = Profiles(profiles, 60)
    for text in [sentence(rng, "es", 6), "the", "Über", "x"]:
        own = plain_profile([text], 60)
        far = {lang: sum(abs(p.index(g) - i) if g in p else 60 for i, g in enumerate(own)) for lang, p in profiles.items()}
        lang, score = judge.nearest(text)
        assert lang == min(far, key=lambda x: (far[x], x)) and abs(score - (1 - far[lang] / (60 * len(own)))) < 1e-12


def test_held_out_accuracy(documents):
    rng = random.Random(2)
    profiles = learn_profiles(documents(*[(i, sentence(rng, lang), lang, "s") for i, lang in enumerate(list(WORDS) * 20)]))
    unseen = [(i, sentence(rng, lang, 8), lang, "s") for i, lang in enumerate(list(WORDS) * 50)]
    found = identify(documents(*unseen), profiles).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(unseen)


def test_texts_without_letters_and_tables_without_languages(documents):
    docs = documents((1, None), (2, ""), (3, "12 !? 😀 ́"), (4, "the"), (4, "the"), (None, "the"))
    known = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in identify(docs, {"en": plain_profile(["the"], 9)}).collect()}
    assert known == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True), None: ("en", True)}
    assert learn_profiles(docs.where("false")) == {}
    assert {r["lang_pred"] for r in identify(docs, {}).collect()} == {"und"}
    assert identify(docs.where("false"), {}).count() == 0
    clash = identify(docs.selectExpr("*", "1 as score", "2 as gram").drop("score"), {})
    assert "gram" in clash.columns
