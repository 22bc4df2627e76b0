"""Personal data in texts, and the words that give its owner away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
A word that keeps appearing next to one such value can identify its owner even
after the value is gone.  How much it tells is measured over the corpus: the
pointwise mutual information of word and value, as a share of the value's own
information content.  At 1 the word never appears without the value.  Words
above one threshold are generalised to their kind, above a second removed,
wherever they stand in a document that holds the value.

A word counts only if it stands near the value in several different passages,
so copies of one document prove nothing.  The corpus statistics are grouped
counts.  Texts that hold a value are stored with it, to be searched again for
the words that turn out to reveal it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOCUMENT_COLUMNS, stored, text_key
from tidewater.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TERM = re.compile(r"[^\W_]+")

NEAR = 5               # words on each side of a value
REACH = 100            # characters in which they are looked for
MIN_PASSAGES = 3
GENERALISE, REMOVE = 0.7, 0.9


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = at
        while domain and start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_values(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every value, by kind and start; offsets count characters."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[str, int, list[tuple[str, int, int]]]]:
    """For each value: its name, a hash of the passage around it, and the words next to it."""
    out = []
    taken = [(a, b) for _, a, b in found]
    for kind, start, end in found:
        left, right = max(0, start - REACH), min(len(text), end + REACH)
        words = [(m[0].lower(), *m.span()) for m in TERM.finditer(text, left, right)
                 if (m.start() > left or left == 0) and (m.end() < right or right == len(text))
                 and not any(m.start() < b and a < m.end() for a, b in taken)]
        words = [w for w in words if w[1] < start][-NEAR:] + [w for w in words if w[1] > start][:NEAR]
        value = text[start:end].lower() if kind in ("email", "ip") else _digits(text[start:end])
        passage = hashlib.blake2b(repr([w[0] for w in words]).encode(), digest_size=8).digest()
        out.append((f"{kind}:{value}", int.from_bytes(passage, "little", signed=True), words))
    return out


FOUND = ("n_email long, n_ip long, n_card long, n_phone long, base string, base_sha256 string, "
         "mentions array<struct<value:string,passage:bigint,words:array<struct<term:string,start:bigint,end:bigint>>>>")


def _search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            found = find_values(text or "")
            base = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
            mentions = [{"value": v, "passage": p, "words": [{"term": t, "start": a, "end": b} for t, a, b in words]}
                        for v, p, words in _mentions(text or "", found)]
            rows.append((*[sum(k == kind for k, _, _ in found) for kind in KINDS], base,
                         hashlib.sha256(base.encode()).hexdigest(), mentions))
        yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "base_sha256", "mentions"])


def _occurrences(texts: pd.Series, bases: pd.Series, general: pd.Series, gone: pd.Series) -> pd.Series:
    """The spans of all words in ``general`` and then ``gone``, outside the values that ``bases`` lists."""
    out = []
    for text, base, *terms in zip(texts, bases, general, gone):
        inside = bytearray(len(text))
        for _, a, b in (s.split(":") for s in base.split(",")):
            inside[int(a):int(b)] = b"\1" * (int(b) - int(a))
        kind_of = {t: kind for kind, words in zip(("term", "removed"), terms) for t in words}
        found = [(kind, *m.span()) for m in TERM.finditer(text)
                 if (kind := kind_of.get(m[0].lower())) and not any(inside[m.start():m.end()])]
        spans = [f"{k}:{a}:{b}" for k, a, b in sorted(found, key=lambda x: (x[0] == "removed", x[1]))]
        out.append(",".join(spans) or None)
    return pd.Series(out, dtype=object)


def revealing_words(docs: DataFrame, near: DataFrame) -> DataFrame:
    """``value, term, disclosure`` of the words that tell enough about a value to be generalised or removed.

    ``near`` has a row per value and word next to it: ``row, value, passage, term``.
    """
    pairs = (near.groupBy("value", "term").agg(F.count_distinct("passage").alias("passages"), F.count_distinct("row").alias("both"))
             .where(F.col("passages") >= MIN_PASSAGES))
    holders = near.groupBy("value").agg(F.count_distinct("row").alias("with_value"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    in_corpus = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    information = F.log(F.col("total") / F.col("with_value"))
    given = F.least(F.col("both") / F.col("with_term"), F.lit(1.0))
    return (pairs.join(holders, "value").join(in_corpus, "term").join(F.broadcast(total))
            .where(information > 0).withColumn("disclosure", 1 + F.log(given) / information)
            .where(F.col("disclosure") >= GENERALISE).select("value", "term", "disclosure"))


def find_disclosures(docs: DataFrame) -> DataFrame:
    """Personal data and revealing words in every text.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    text_key``.  ``spans`` lists ``kind:start:end`` by kind, then start; after
    the four kinds of values come ``term`` (to generalise) and ``removed``.  A
    null text counts as empty; repeated rows are searched one by one, and an
    empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    found = stored(docs.select("doc_id", "text", text_key().alias("text_key"), F.pandas_udf(_search, FOUND)("text").alias("f"))
                   .select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "f.*",
                           F.when(F.col("f.base") != "", F.col("text")).alias("text")), "personal-data")
    near = (found.select("row", F.explode("mentions").alias("m")).select("row", "m.value", "m.passage", F.explode("m.words").alias("w"))
            .select("row", "value", "passage", "w.*"))
    holders = found.select("row", F.explode(F.array_distinct("mentions.value")).alias("value"))
    telling = (holders.join(revealing_words(docs, near), "value")
               .groupBy("row", "term").agg(F.max("disclosure").alias("disclosure"))
               .groupBy("row").agg(F.collect_list(F.when(F.col("disclosure") < REMOVE, F.col("term"))).alias("general"),
                                   F.collect_list(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("gone")))
    extra = (found.where("base <> ''").select("row", "text", "base").join(telling, "row")
             .select("row", F.pandas_udf(_occurrences, "string")("text", "base", "general", "gone").alias("extra")))
    return (found.drop("text").join(extra, "row", "left")
            .select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
                    F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), "extra").alias("spans"), "text_key"))


def document_disclosures(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_disclosures(read_table(spark, folder, "documents")).drop("text_key")


def _kind_of(word: str) -> str:
    return "<NUMBER>" if word.isdigit() else "<NAME>" if word[:1].isupper() else "<WORD>"


def redact(text: str, spans: str) -> str:
    """``text`` with each value or generalised word replaced by its kind, and removed words gone."""
    parsed = sorted((int(a), int(b), kind) for kind, a, b in (s.split(":") for s in spans.split(",") if s))
    out, free = [], 0
    for start, end, kind in parsed:
        if start >= free:
            out += [text[free:start], _kind_of(text[start:end]) if kind == "term" else "" if kind == "removed" else f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join(out) + text[free:]


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data redacted; returns the columns of ``documents``."""
    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not s else redact(t, s) for t, s in zip(texts, spans)], dtype=object)
    spans = (find_disclosures(docs).where("spans <> ''").groupBy(F.col("doc_id").alias("id"), "text_key")
             .agg(F.first("spans").alias("spans")))
    own = docs.select(*DOCUMENT_COLUMNS, text_key().alias("key"))
    return (own.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")), "left")
            .select("doc_id", redacted("text", "spans").alias("text"), "lang", "source")
            .select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars")))
