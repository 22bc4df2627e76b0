"""Byte-level BPE encoding and decoding with a vocabulary of merge ranks.

A text is cut into words with the blank before them, and each word into
pre-tokens, which are looked up in two tiers.  If the
whole pre-token is in the vocabulary, a minimal perfect hash finds its id: one
probe into tables with exactly one slot per entry.  Otherwise its bytes become
a linked list, and a heap hands out the adjacent pair with the lowest rank to
merge until no pair is in the vocabulary.

The vocabulary is read once where the job is planned, and its tables (a few
megabytes, whatever the corpus) are broadcast.  Each Python worker remembers
the words it has met lately, up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# The split pattern that the vocabulary's ranks were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space and the words between them; the pattern above never joins what this one parts.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+"
VOCABULARY = "byte_bpe_50k.tiktoken"
REMEMBERED = 500_000
MIX = 0x9E3779B97F4A7C15
U64 = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``<base64> <rank>`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash from byte strings to values: as many slots as keys, and one probe.

    Keys fall into buckets.  From the largest bucket on, each looks for a seed
    that sends all its keys to free slots; a bucket of one key stores its slot.
    A slot keeps its key, so strings outside the set are told apart.
    """

    def __init__(self, values: dict[bytes, int]):
        n = self.size = max(len(values), 1)
        self.buckets = n // 3 + 1
        self.seeds = [0] * self.buckets
        self.keys: list[bytes | None] = [None] * n
        self.values = [0] * n
        groups: dict[int, list[bytes]] = {}
        for key in values:
            groups.setdefault(xxhash.xxh3_64_intdigest(key) % self.buckets, []).append(key)
        free = n - 1
        for bucket, keys in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
            if len(keys) > 1:
                hashes = [xxhash.xxh3_64_intdigest(key) for key in keys]
                seed = 1
                while True:
                    slots = [self._slot(h, seed) for h in hashes]
                    if len(set(slots)) == len(slots) and all(self.keys[s] is None for s in slots):
                        break
                    seed += 1
            else:
                while self.keys[free] is not None:
                    free -= 1
                slots, seed = [free], -free - 1
            self.seeds[bucket] = seed
            for slot, key in zip(slots, keys):
                self.keys[slot], self.values[slot] = key, values[key]

    def _slot(self, h: int, seed: int) -> int:
        return (((h ^ seed) * MIX & U64) >> 20) % self.size

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.buckets]
        slot = -seed - 1 if seed < 0 else self._slot(h, seed)
        return self.values[slot] if self.keys[slot] == key else None


class Encoder(dict):
    """Maps a word to its ids, and remembers at least the last ``REMEMBERED`` different words."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        self.words = re.compile(WORDS).findall
        self.pieces = regex.compile(PATTERN).findall
        self.bytes_of = [b""] * (max(ranks.values(), default=0) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word)
        if ids is None:
            ids = tuple(chain.from_iterable(map(self.look_up, self.pieces(word))))
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def look_up(self, piece: str) -> tuple[int, ...] | list[int]:
        raw = piece.encode()
        found = self.whole.get(raw)
        return self.merge(raw) if found is None else (found,)

    def merge(self, raw: bytes) -> list[int]:
        """Merges adjacent parts, lowest rank first and leftmost among equals, until no pair has a rank."""
        rank_of, n = self.ranks.get, len(raw)
        after = list(range(1, n + 2))                                # the start of the next part
        before = list(range(-1, n))                                  # the start of the part to the left
        pair = [rank_of(raw[i:i + 2], -1) for i in range(n - 1)]     # the rank of this part with the next
        pair.append(-1)
        heap = [rank << 32 | i for i, rank in enumerate(pair) if rank >= 0]
        heapq.heapify(heap)
        while heap:
            rank, start = divmod(heapq.heappop(heap), 1 << 32)
            if pair[start] != rank:
                continue                                             # one of the two parts has changed since
            middle = after[start]
            end = after[start] = after[middle]
            pair[middle] = pair[start] = -1
            if end < n:
                before[end] = start
                rank = pair[start] = rank_of(raw[start:after[end]], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | start)
            left = before[start]
            if left >= 0:
                rank = pair[left] = rank_of(raw[left:end], -1)
                if rank >= 0:
                    heapq.heappush(heap, rank << 32 | left)
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[raw[start:after[start]]])
            start = after[start]
        return ids

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.words(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


_encoders: dict[str, Encoder] = {}


def _encoder(name: str, ranks) -> Encoder:
    """This worker's encoder for the broadcast ``ranks``; ``name`` is a digest of them."""
    if name not in _encoders:
        _encoders[name] = Encoder(ranks.value)
    return _encoders[name]


def _shared(spark: SparkSession, path: str):
    ranks = read_ranks(path)
    name = hashlib.sha1(repr(sorted(ranks.items(), key=lambda x: x[1])).encode()).hexdigest()
    return name, spark.sparkContext.broadcast(ranks)


def vocabulary_path(name: str = VOCABULARY, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Each document's text as token ids: ``doc_id, ids``.  A null text has no ids."""
    name, ranks = _shared(docs.sparkSession, path or vocabulary_path())

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(name, ranks)
        for texts in batches:
            yield pd.Series([encoder.encode(text or "") for text in texts], dtype=object)
    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The bytes that each row's ids stand for: ``doc_id, content``.  Null ids stand for nothing."""
    name, ranks = _shared(encoded.sparkSession, path or vocabulary_path())

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(name, ranks)
        for rows in batches:
            yield pd.Series([encoder.decode([] if ids is None else ids) for ids in rows], dtype=object)
    return encoded.select("doc_id", decode("ids").alias("content"))


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encodes every text, decodes the ids again, and returns digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the ids in
    decimal, joined by blanks, and the decoded bytes.  A null text counts as
    empty; repeated rows give repeated rows; an empty table gives none.
    """
    name, ranks = _shared(docs.sparkSession, path or vocabulary_path())
    sha = lambda data: hashlib.sha256(data).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(name, ranks)
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoder.encode(text or "")
                rows.append((len(ids), sha(str(ids)[1:-1].replace(",", "").encode()),
                             sha(encoder.decode(ids))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table."""
    return encoding_digests(read_table(spark, folder, "documents"))
