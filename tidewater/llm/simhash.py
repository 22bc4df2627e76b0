"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes 64 majority votes over the hashes of a text's word
shingles, so texts that share most shingles differ in few bits.  Documents
whose fingerprints differ in at most ``max_distance`` bits are linked, and
linked documents form a group.

Exact copies share a fingerprint and are one row from then on.  The 64 bits are
cut into ``max_distance + 2`` blocks; two close fingerprints agree in at least
two blocks whole, so only fingerprints that share a pair of blocks can be
close.  Each fingerprint also carries a table of its distances to fixed
reference fingerprints (pivots).  By the triangle inequality, two fingerprints
within ``max_distance`` differ by no more than that in their distance to any
pivot.  Candidates are therefore sorted by the first pivot's distance, a sweep
stops where it differs by too much, pairs with a larger difference in any other
coordinate are discarded, and the survivors are compared bit by bit.

A pair of blocks that very many fingerprints share is split into tiles, and each
pair of tiles is a cell of its own.  A cell reports only the links that join
separate groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import DOCUMENT_COLUMNS, stored, text_key
from tidewater.llm.components import connected_components
from tidewater.sources.tables import read_table

SEED = 42
TILE = 4096
PIVOTS = [xxhash.xxh64_intdigest(str(i), SEED) for i in range(16)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of UTF-8 text over shingles of ``width`` words, ASCII letters in lower case; no words: zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(joined)]
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:])], np.uint64)
    votes = sum(np.unpackbits(hashes[i:i + 65536, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (as a signed number) of every row; a null text counts as empty."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(x or b"", width)) for x in texts], dtype="int64")
    return docs.select("doc_id", text_key().alias("text_key"), of(F.col("text").cast("binary")).alias("fingerprint"))


def _distances(pivots: list[int]) -> Column:
    """Distances to eight pivots, one byte each."""
    return sum((F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(p)))).cast("long"), 8 * i)
                for i, p in enumerate(pivots[1:], 1)),
               F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(pivots[0])))).cast("long"))


def _candidates(unique: DataFrame, max_distance: int) -> DataFrame:
    """``cell, fingerprint, near, far``: fingerprints in a cell share two whole blocks; each pair that does shares a cell."""
    cuts = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(a | b))))
                     for i, (a, b) in enumerate(combinations(blocks, 2))])
    keyed = unique.select("fingerprint", F.explode(keys).alias("key"))
    full = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE)
            .select("key", F.ceil(F.col("n") / TILE).alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint", F.lit("tile")), F.col("tiles"))
    partners = F.transform(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda other: F.xxhash64(
        F.col("key"), F.least(own, other), F.greatest(own, other)))
    return (keyed.join(full, "key", "left")
            .select("fingerprint", F.explode(F.when(F.col("tiles").isNull(), F.array("key")).otherwise(partners)).alias("cell"))
            .select("cell", "fingerprint", _distances(PIVOTS[:8]).alias("near"), _distances(PIVOTS[8:]).alias("far")))


def close_pairs(cell: np.ndarray, prints: np.ndarray, table: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links between rows of one cell that are at most ``most`` bits apart, as few as keep linked rows together.

    ``table`` has a column per pivot; rows are sorted by cell and first column.
    """
    parent = np.arange(len(cell))
    links, at, step = [], np.arange(len(cell)), 1
    while True:
        at = at[at + step < len(cell)]
        at = at[(cell[at] == cell[at + step]) & (table[at + step, 0] - table[at, 0] <= most)]
        if not len(at):
            return links
        pairs = at[parent[at] != parent[at + step]]
        pairs = pairs[np.abs(table[pairs] - table[pairs + step]).max(axis=1, initial=0) <= most]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= most]
        for i in pairs.tolist():
            a, b = i, i + step
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(pairs) and (parent[parent] != parent).any():
            parent = parent[parent]
        step += 1


def _sweep(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: np.ndarray) -> pa.RecordBatch:
            prints = rows[:, 1].view(np.uint64)
            table = np.ascontiguousarray(rows[:, 2:]).view(np.uint8).astype(np.int8)
            found = np.array(close_pairs(rows[:, 0], prints, table, most), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(rows[found[:, 0], 1]), pa.array(rows[found[:, 1], 1])], ["a", "b"])
        rest = np.empty((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            # The last cell may go on in the next batch.
            last = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
            rest = rows[last:]
            if last:
                yield out(rows[:last])
        if len(rest):
            yield out(rest)
    return run


def link_fingerprints(unique: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``max_distance`` bits apart, directly or through others."""
    first = F.col("near").bitwiseAND(F.lit(255))
    return (_candidates(unique, max_distance).repartition("cell").sortWithinPartitions("cell", first)
            .mapInArrow(_sweep(max_distance), "a long, b long"))


def _grouped(docs: DataFrame, width: int, max_distance: int) -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id`` of every row; a group's rows share ``root``."""
    marked = stored(fingerprints(docs, width), "fingerprints")
    unique = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "unique-fingerprints")
    roots = connected_components(link_fingerprints(unique.select("fingerprint"), max_distance))
    rooted = (unique.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def group_documents(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; the component's id is its smallest document id.

    Texts without words (null, empty, blank) have fingerprint zero and are
    linked like any other.  Repeated rows fall into one component.  A null
    document id counts only where a component has no other.  An empty table
    gives no rows.
    """
    return _grouped(docs, width, max_distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return group_documents(read_table(spark, folder, "documents"))


def one_per_group(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; returns the columns of ``documents``.

    Different texts that share an id are told apart, and a document without an
    id is kept only where its group has no other.
    """
    identity = ["no_id", "id", "text_key"]
    marks = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id")]
    kept = (_grouped(docs, width, max_distance).select("root", *marks, "text_key")
            .groupBy("root").agg(F.min(F.struct(*identity)).alias("first")).select("first.*"))
    # Both steps deal texts by the same columns, so they are shuffled once.
    return (docs.select(*DOCUMENT_COLUMNS, *marks, text_key().alias("text_key"))
            .join(kept, identity, "left_semi").dropDuplicates(identity).select(*DOCUMENT_COLUMNS))
