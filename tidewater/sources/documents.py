"""Document files to page text.

Files are read with Spark's ``binaryFile`` source, so listing and reading are
distributed; a caller-supplied extractor turns each file's bytes into page
texts inside ``mapInPandas``.  The default extractor uses ``pypdf`` when it is
installed and otherwise splits plain text at form feeds (the page break of
text exports).
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

PAGE_SCHEMA = "doc_id bigint, page int, text string, path string"


def default_extractor(data: bytes) -> list[str]:
    if data[:5] == b"%PDF-":
        try:
            from pypdf import PdfReader
        except ImportError as e:
            raise RuntimeError("reading PDF files needs pypdf, or pass an extractor") from e
        return [p.extract_text() or "" for p in PdfReader(io.BytesIO(data)).pages]
    return data.decode("utf-8", errors="replace").split("\f")


def doc_id_of(path: str) -> int:
    """A stable 63-bit id for a file path."""
    return int.from_bytes(hashlib.sha1(path.encode()).digest()[:8], "big") >> 1


def read_pages(spark: SparkSession, path: str, extractor: Callable[[bytes], list[str]] | None = None,
               doc_id: Callable[[str], int] | None = None) -> DataFrame:
    """One row per page: doc_id, page (from 1), text, path.  An empty file has no page."""
    extract = extractor or default_extractor
    ident = doc_id or doc_id_of

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for p, content in zip(b["path"], b["content"]):
                for i, text in enumerate(extract(bytes(content)), start=1):
                    rows.append((ident(p), i, text, p))
            yield pd.DataFrame(rows, columns=["doc_id", "page", "text", "path"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(pages, PAGE_SCHEMA)
