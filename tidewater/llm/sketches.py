"""Document fingerprints that show how much two versions of a text share.

A text is cut into passages (sentences and lines) and each gets a 64-bit
digest.  The fingerprint is an invertible Bloom lookup table: every digest is
added to three cells, each a count, an XOR of digests and an XOR of check
hashes.  Subtracting two tables cancels the passages both texts hold.  Peeling
then reads the others back: a cell with one digest left gives it away, it is
taken out of its other cells, and so on.  If cells remain in the end, the
difference was too large for the table and both sides try again with a larger one.

Tables are built and peeled for a whole batch of documents at once.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import text_key
from tidewater.sources.tables import read_table

CELLS = 24            # of a fingerprint; a multiple of three
GROWTH = 4
LONG_PASSAGE = 400    # bytes; longer ones are cut after about every eighth word
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
LOWEST = -(1 << 63)


def passages(text: bytes) -> list[bytes]:
    """Sentences and lines; very long ones are cut after words picked by their hash, so equal stretches are cut alike."""
    out = []
    for passage in text.replace(b". ", b".\n").split(b"\n"):
        if len(passage) <= LONG_PASSAGE:
            out.append(passage)
            continue
        words, start = passage.split(b" "), 0
        for i, word in enumerate(words, 1):
            if zlib.crc32(word) % 8 == 0 or i == len(words):
                out.append(b" ".join(words[start:i]))
                start = i
    return [p for p in out if p]


def _mix(keys: np.ndarray, which: int) -> np.ndarray:
    mixed = keys * MULTIPLIERS[which]
    return (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIERS[(which + 1) % 4] >> np.uint64(17)


class Digests:
    """The passage digests of many texts: ``keys``, the text each belongs to, and each text's number of them."""

    def __init__(self, texts: list[bytes]):
        each = [[xxhash.xxh3_64_intdigest(p) for p in passages(t)] for t in texts]
        self.sizes = np.array([len(x) for x in each], np.int64)
        owner = np.repeat(np.arange(len(texts)), self.sizes)
        keys = np.array([k for x in each for k in x], np.uint64)
        order = np.lexsort((keys, owner))
        self.owner, keys = owner[order], keys[order]
        # A passage that comes again in a text gets a digest of its own.
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (self.owner[1:] != self.owner[:-1])
        first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
        self.keys = keys + (np.arange(len(keys)) - first).astype(np.uint64) * MULTIPLIERS[3]

    def tables(self, cells: int, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, digest sums and check sums, one row per text (or chosen text)."""
        owner, keys, n = self.owner, self.keys, len(self.sizes)
        if chosen is not None:
            place = np.full(n, -1)
            place[chosen] = np.arange(len(chosen))
            held = place[owner] >= 0
            owner, keys, n = place[owner[held]], keys[held], len(chosen)
        out = np.zeros(n * cells, np.int64), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)
        _toggle(out, owner, keys, np.ones(len(keys), np.int64), cells)
        return out


def _toggle(table, owner, keys, signs, cells: int) -> None:
    """Adds digests (or takes them out, which differs only in the sign of the count)."""
    third = cells // 3
    for k in range(3):
        at = owner * cells + k * third + (_mix(keys, k) % np.uint64(third)).astype(np.int64)
        np.add.at(table[0], at, signs)
        np.bitwise_xor.at(table[1], at, keys)
        np.bitwise_xor.at(table[2], at, _mix(keys, 3))


def differing(a, b, cells: int) -> np.ndarray:
    """How many digests each pair of tables differs in; -1 where the tables are too small to tell."""
    table = a[0] - b[0], a[1] ^ b[1], a[2] ^ b[2]
    found = np.zeros(len(table[0]) // cells, np.int64)
    look = np.arange(len(table[0]))
    for _ in range(cells + 1):
        look = look[(np.abs(table[0][look]) == 1) & (_mix(table[1][look], 3) == table[2][look])]
        if not len(look):
            break
        owner, keys, signs = look // cells, table[1][look], table[0][look]
        order = np.lexsort((keys, owner))
        owner, keys, signs = owner[order], keys[order], signs[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        owner, keys, signs = owner[new], keys[new], signs[new]
        np.add.at(found, owner, 1)
        _toggle(table, owner, keys, -signs, cells)
        look = (np.unique(owner)[:, None] * cells + np.arange(cells)).ravel()
    rest = (table[0] != 0) | (table[1] != 0) | (table[2] != 0)
    found[rest.reshape(-1, cells).any(axis=1)] = -1
    return found


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """The share of passages that the texts of each pair have in common, 0 to 1; two texts without any are alike."""
    found = np.full(len(a.sizes), -1)
    left, cells = np.arange(len(found)), CELLS
    while len(left):
        found[left] = differing(a.tables(cells, left), b.tables(cells, left), cells)
        left, cells = left[found[left] < 0], cells * GROWTH
    total = a.sizes + b.sizes
    return np.where(total == 0, 1.0, (total - found) / np.maximum(total, 1))


def written(digests: Digests) -> list[str]:
    """Each text's fingerprint as text: its cells, packed and in base 64."""
    counts, keys, checks = digests.tables(CELLS)
    packed = np.empty(len(counts), [("count", "<i2"), ("key", "<u8"), ("check", "<u4")])
    packed["count"], packed["key"], packed["check"] = counts, keys, checks
    return [base64.b64encode(row.tobytes()).decode() for row in packed.reshape(-1, CELLS)]


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order, each range closed by a copy of the row that follows it."""
    carried = None
    for frame in frames:
        frame = frame if carried is None else pd.concat([carried, frame], ignore_index=True)
        carried = frame.iloc[-1:]
        texts = frame["text"].tolist()
        edited = [t[:len(t) - len(t) // 4] + after[:len(t) // 4] for t, after in zip(texts, texts[1:])]
        own = ~frame["closing"].to_numpy(bool)[:-1]
        raw, changed = [t.encode() for t in texts], [t.encode() for t in edited]
        here, there, after = Digests(raw[:-1]), Digests(changed), Digests(raw[1:])
        yield pd.DataFrame({
            "doc_id": frame["doc_id"].iloc[:-1], "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in changed],
            "fingerprint": written(here), "edited_fingerprint": written(there),
            "near_edited": likeness(here, there), "near_next": likeness(here, after)})[own]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, whose last quarter comes from the next document.

    Documents follow each other by id, and the first one follows the last.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  A null text counts as empty.  A null id comes
    first; rows with equal ids are ordered by a hash of their text.  An empty
    table gives no rows.

    The ids are cut into ranges of equal size, one shuffle brings each range
    together in order, and a range also gets the first row of the next.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(LOWEST)).cast("long").alias("place"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.array(docs.select(F.col("place").cast("double").alias("place"))
                    .approxQuantile("place", [i / parts for i in range(1, parts)], 0.2 / parts), np.float64)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, places.to_numpy(np.float64), side="right"), dtype="int32")

    ranged = docs.withColumn("part", range_of("place"))
    # One row per range, whatever the table's size.
    heads = sorted((r["part"], r["place"]) for r in ranged.groupBy("part").agg(F.min("place").alias("place")).collect())
    before = spark.createDataFrame([(place, heads[i - 1][0]) for i, (_, place) in enumerate(heads)], "place long, part int")
    closing = (docs.where(F.col("place").isin([place for _, place in heads]) | F.col("doc_id").isNull())
               .join(F.broadcast(before), "place").groupBy("place", "part")
               .agg(F.min_by(F.struct("doc_id", "text"), text_key()).alias("first"))
               .select("first.doc_id", "first.text", "place", "part", F.lit(True).alias("closing")))
    return (ranged.withColumn("closing", F.lit(False)).unionByName(closing).withColumn("key", text_key())
            .repartition("part").sortWithinPartitions("part", "closing", "place", "key")
            .select("doc_id", "text", "closing")
            .mapInPandas(_compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                   "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and likeness for the whole ``documents`` table."""
    return compare_with_next(read_table(spark, folder, "documents"))
