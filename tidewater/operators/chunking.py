"""Chunks of page text, as spans between cut positions.

A page may be cut before every occurrence of the first separator that it holds.
Cut positions less than ``size`` code points apart form a run.  A chunk reaches
from one position of a run to the last one within ``size``, and the next chunk
starts at the first position that repeats at most ``overlap`` code points and
still leaves room for the piece that follows.  Both are binary searches.  Where
two positions lie further apart, the text between them gets positions of its own
from the separators left, or stays whole if it holds none.  Chunks are trimmed
and empty ones dropped.  Pages are cut in parallel.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Paragraph, line, full stop, space: tried in this order.
SEPARATORS = ("\n\n", "\n", ".", " ")
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 100
# Pages whose chunks a worker holds at the same time.
PAGES_AT_ONCE = 256
# Characters trimmed from both ends of a chunk: space, tab, CR, LF, form feed.
TRIM = " \t\r\n\f"


def _positions(text: str, start: int, end: int, separator: str) -> list[int]:
    """Where ``text[start:end]`` may be cut, its ends included."""
    found = [start]
    at = text.find(separator, start, end)
    while at >= 0:
        if at > start:
            found.append(at)
        at = text.find(separator, at + len(separator), end)
    return [*found, end]


def _runs(text: str, start: int, end: int, separators: Sequence[str], size: int) -> Iterator[list[int]]:
    """Runs of cut positions, in order; two positions ``size`` or more apart are a run of their own."""
    level = next((i for i, s in enumerate(separators) if text.find(s, start, end) >= 0), None)
    if level is None:
        yield [start, end]
        return
    positions = _positions(text, start, end, separators[level])
    first = 0
    for i, (left, right) in enumerate(pairwise(positions)):
        if right - left >= size:
            if i > first:
                yield positions[first:i + 1]
            yield from _runs(text, left, right, separators[level + 1:], size)
            first = i + 1
    if first < len(positions) - 1:
        yield positions[first:]


def _spans(run: list[int], size: int, overlap: int) -> Iterator[tuple[int, int]]:
    """Start and end of each chunk of a run."""
    start, last = 0, len(run) - 1
    while True:
        end = max(start + 1, bisect_right(run, run[start] + size) - 1)
        yield run[start], run[end]
        if end == last:
            return
        start = bisect_left(run, max(run[end] - overlap, run[end + 1] - size))


def split_text(text: str | None, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
               separators: Sequence[str] = SEPARATORS) -> list[str]:
    """Chunks of one text, in order."""
    if not text:
        return []
    spans = (span for run in _runs(text, 0, len(text), separators, size) for span in _spans(run, size, overlap))
    return [chunk for chunk in (text[start:end].strip(TRIM) for start, end in spans) if chunk]


def chunk_pages(pages: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                separators: Sequence[str] = SEPARATORS) -> DataFrame:
    """Pages (doc_id, page, text) to chunks (doc_id, page, chunk_no, text).

    The splitter runs in an Arrow-batched pandas UDF; ``posexplode`` numbers
    the chunks of each page from 0.
    """
    seps = tuple(separators)

    @pandas_udf("array<string>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for start in range(0, len(texts), PAGES_AT_ONCE):
                yield texts[start:start + PAGES_AT_ONCE].map(lambda t: split_text(t, size, overlap, seps))

    return (pages.select("doc_id", "page", F.posexplode(cut(F.col("text"))).alias("chunk_no", "text"))
            .select("doc_id", "page", F.col("chunk_no").cast("int").alias("chunk_no"), "text"))
