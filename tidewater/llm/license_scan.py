"""License scans: stated license names, and passages that match a notice template.

Names are found where their words stand next to each other.  Templates are
found by an exact set-similarity join: a passage matches if it holds at least
``threshold`` of the template's distinct words within ``STRETCH`` times the
template's length, so notices are found however their lines are wrapped.  The
join does not compare every passage with every template:

* words are ordered by how many documents of the whole corpus hold them, rarest first;
* texts are cut into overlapping blocks, and a block can only match if it holds
  one of the template's first words in that order (prefix filter),
* has enough template words at all (length filter),
* and has enough of them left after the word both share (positional filter).

Survivors are compared word by word.  That also settles what a share of words
cannot tell: a template names words that tell its license from similar ones,
and words that only other licenses have.

The templates and their words are the only sides that are broadcast or
collected, and their size is that of the argument, not of the corpus.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import let, stored
from tidewater.sources.tables import read_table

# License names as they are written, and the label each one gets.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

class Template(NamedTuple):
    """A notice: words in ``needs`` must be there, and words in ``bars`` must not."""
    label: str
    text: str
    needs: tuple[str, ...] = ()
    bars: tuple[str, ...] = ()


_OTHER_GPL = ("lesser", "library", "affero")
_OTHER_CC = ("noncommercial", "noderivatives", "noderivs", "sharealike", "nc", "nd", "sa")

# Short notices and opening sentences of well-known licenses.
TEMPLATES = [
    Template("mit", "Released under the MIT License.", ("mit",)),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0.", ("apache", "2")),
    Template("gpl-3.0", "This work is licensed under the GNU General Public License, version 3.", ("gnu", "3"), _OTHER_GPL),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                    "General Public License as published by the Free Software Foundation", ("gnu",), _OTHER_GPL),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("mozilla", "2")),
    Template("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
             ("commons", "4"), _OTHER_CC),
    Template("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0.", ("nc", "4"), ("sa", "nd")),
    Template("all-rights-reserved", "All rights reserved."),
]
STRETCH = 1.25

_WORD_CHARS = string.digits + string.ascii_lowercase
_OTHERS = "".join(chr(c) for c in range(128) if chr(c) not in _WORD_CHARS + string.ascii_uppercase)


def _plain(text: Column) -> Column:
    """ASCII letters in lower case, and a blank for every ASCII character that is in no word."""
    return F.translate(text, string.ascii_uppercase + _OTHERS, string.ascii_lowercase + " " * len(_OTHERS))


def _words(plain: Column) -> Column:
    return F.array_remove(F.split(plain, " "), "")


def _spoken(text: str) -> list[str]:
    """The words of a template, by the rule that splits documents."""
    return "".join(c if c in _WORD_CHARS or ord(c) > 127 else " " for c in text.lower()).split()


def template_words(text: str) -> list[str]:
    """The distinct words of a template."""
    return sorted(set(_spoken(text)))


def span(text: str) -> int:
    """Within how many words the words of a template have to stand."""
    return math.ceil(STRETCH * len(_spoken(text)))


def _name_places(words: Column) -> Column:
    """``(start, label)`` of every place where a license name stands."""
    def places(name: str, label: str) -> Column:
        first, length = name.split()[0], len(name.split())
        starts = F.filter(F.transform(words, lambda w, i: F.when(w == first, i)), lambda i: i.isNotNull())
        return F.transform(F.filter(starts, lambda i: F.array_join(F.slice(words, i + 1, length), " ") == name),
                           lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))
    return F.concat(*[places(name, label) for name, label in NAMES.items()])


def word_order(docs: DataFrame, templates: list[Template]) -> list[str]:
    """The templates' words, those that the fewest documents hold first."""
    vocabulary = sorted({w for t in templates for w in template_words(t.text)})
    held = F.array_intersect(_words(_plain(F.col("text"))), F.array(*[F.lit(w) for w in vocabulary]))
    counts = {r["word"]: r["n"] for r in docs.where("text is not null").select(F.explode(held).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def template_prefixes(templates: list[Template], order: list[str], threshold: float) -> list[tuple]:
    """``word, template, place, needed, ranks`` of the first words of each template: a match holds one of them."""
    index = []
    for number, template in enumerate(templates):
        ranks = sorted(order.index(w) for w in template_words(template.text))
        needed = math.ceil(threshold * len(ranks) - 1e-9)
        index += [(order[r], number, place, needed, ranks) for place, r in enumerate(ranks[:len(ranks) - needed + 1])]
    return index


def license_features(docs: DataFrame, first_words: list[str], step: int) -> DataFrame:
    """One row per document: word count, license names, and the blocks of words that hold one of ``first_words``.

    Blocks are twice ``step`` words long and overlap by half, so any ``step``
    words in a row stand together in one.
    """
    wanted = F.array(*[F.lit(w) for w in first_words]).cast("array<string>")
    # Every name holds "license" or "cc": other texts need no search word by word.
    named = lambda words: F.when(F.arrays_overlap(words, F.array(F.lit("license"), F.lit("cc"))), _name_places(words))
    blocks = lambda words: F.when(F.arrays_overlap(words, wanted), F.filter(
        F.transform(F.sequence(F.lit(0), F.size(words) - 1, F.lit(step)), lambda start: F.slice(words, start + 1, 2 * step)),
        lambda block: F.arrays_overlap(block, wanted)))
    found = let(_words(_plain(F.coalesce("text", F.lit("")))), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), named(words).alias("places"), blocks(words).alias("blocks")))
    return (docs.select("doc_id", found.alias("found"))
            .select(F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"))


def _best_share(template: Template) -> Column:
    """The greatest share of a template's words in any stretch of ``block`` that has the right other words too."""
    known = template_words(template.text)
    words, length = F.array(*[F.lit(w) for w in known]), span(template.text)
    right = lambda stretch: F.lit(True)
    if template.needs:
        needs = F.array(*[F.lit(w) for w in template.needs])
        right = lambda stretch: F.size(F.array_except(needs, stretch)) == 0
    if template.bars:
        fits, bars = right, F.array(*[F.lit(w) for w in template.bars])
        right = lambda stretch: fits(stretch) & ~F.arrays_overlap(stretch, bars)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("block") - length + 1))
    return F.array_max(F.transform(F.transform(starts, lambda at: F.slice("block", at, length)), lambda stretch: F.when(
        right(stretch), F.size(F.array_intersect(stretch, words)) / F.lit(len(known)))))


def match_templates(blocks: DataFrame, templates: list[Template], order: list[str], threshold: float) -> DataFrame:
    """``row, label, containment`` of every block (``row, block``) and template it matches."""
    prefixes = blocks.sparkSession.createDataFrame(template_prefixes(templates, order, threshold),
                                                   "word string, template int, place int, needed int, ranks array<int>")
    by_rank = F.array(*[F.lit(w) for w in order])
    ranks = F.transform(F.array_intersect("block", by_rank), lambda w: (F.array_position(by_rank, w) - 1).cast("int"))
    survivors = (blocks.select("row", "block", F.sort_array(ranks).alias("held"))
                 .select("row", "block", "held", F.posexplode("held").alias("at", "rank"))
                 .withColumn("word", F.get(by_rank, F.col("rank")))
                 .join(F.broadcast(prefixes), "word")
                 .where((F.size("held") >= F.col("needed"))
                        & (F.least(F.size("held") - F.col("at"), F.size("ranks") - F.col("place")) >= F.col("needed")
                           - F.least("at", "place"))
                        & (F.size(F.array_intersect("held", "ranks")) >= F.col("needed"))))
    share, label = F.lit(None).cast("double"), F.lit(None).cast("string")
    for number, template in enumerate(templates):
        share = F.when(F.col("template") == number, _best_share(template)).otherwise(share)
        label = F.when(F.col("template") == number, template.label).otherwise(label)
    return (survivors.select("row", label.alias("label"), share.alias("containment"))
            .where(F.col("containment") >= threshold - 1e-9))


def scan_licenses(docs: DataFrame, templates: list[Template] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """License names and template matches of every document.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels,
    labels, score``; ``score`` is 1 where a name stands, else the best share of
    a template's words in one passage.  Texts that are null or empty have no words and no
    labels; repeated rows are scanned one by one; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    order = word_order(docs, templates)
    first_words = sorted({prefix[0] for prefix in template_prefixes(templates, order, threshold)})
    step = max((span(t.text) for t in templates), default=1)
    features = stored(license_features(docs, first_words, step), "license-features")
    matched = (match_templates(features.select("row", F.explode("blocks").alias("block")), templates, order, threshold)
               .groupBy("row").agg(F.collect_set("label").alias("matched"), F.max("containment").alias("containment")))
    places = F.coalesce("places", F.array().cast("array<struct<start:bigint,label:string>>"))
    label_text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (features.join(matched, "row", "left").withColumn("places", places)
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
                    label_text(F.col("places.label")).alias("base_labels"),
                    label_text(F.concat("places.label", F.coalesce("matched", F.array().cast("array<string>")))).alias("labels"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License scan of the whole ``documents`` table."""
    return scan_licenses(read_table(spark, folder, "documents"))
