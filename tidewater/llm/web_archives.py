"""Converts legacy ARC web archives to WARC, and reads WARC archives.

An ARC archive begins with a version block that names the fields of the header
lines that follow; version 1 has five, version 2 has ten.  Each header line ends
in the length of the record's content.  The converter gives every record what WARC
needs and ARC lacks: an identifier made from its place, an ISO timestamp, a
type, and digests of content and payload.  Where records have the same payload,
one stays a response and the others become revisits that refer to it.

Archives come as rows of ``path, content``, as Spark's ``binaryFile`` source
gives them, and are written by Spark's text writer, so any store that Spark
reaches will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored

FIELDS = {"1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
          "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset",
                "Filename", "Archive-length"]}
RECORD = ("record_id string, url string, ip string, date string, media_type string, http boolean, head string, "
          "content binary, payload_bytes long, payload_digest string, block_digest string")
ENTRY = ("record_id string, record_type string, url string, date string, refers_to_id string, head string, "
         "payload_bytes long, payload_digest string, intact boolean")
BATCH_BYTES = 8 << 20
ARCHIVE_BYTES = 64 << 20
HEADER_END = re.compile(rb"\r?\n\r?\n")


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _unpacked(content: bytes) -> bytes:
    """The bytes of an archive, whether plain or in one or many gzip members."""
    if content[:2] != b"\x1f\x8b":
        return content
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``offset, header fields, content`` of each record; a line that is no header is skipped."""
    at, names = 0, FIELDS["1"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line, start = content[at:end].decode("utf-8", "replace").rstrip("\r"), end + 1
        # Only the URL may hold blanks, and the version block always has the fields of version 1.
        first = at == 0 and line.startswith("filedesc:")
        fields = FIELDS["1"] if first else names
        values = line.rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not re.fullmatch(r"[0-9]{1,18}", values[-1]):
            at = start
            continue
        length = int(values[-1])
        body = content[start:start + length]
        if first:
            names = FIELDS.get(body[:1].decode("ascii", "replace"), FIELDS["1"])
        else:
            yield at, dict(zip(fields, values)), body
        at = start + length


def _timestamp(date: str) -> str:
    """A 14-digit ARC date (or a shorter one, cut at the end) in ISO form."""
    d = (date if re.fullmatch(r"[0-9]{4,14}", date) else "1970").ljust(14, "x")
    parts = [d[4:6], d[6:8], d[8:10], d[10:12], d[12:14]]
    month, day, hour, minute, second = [p if "x" not in p else low for p, low in zip(parts, ["01", "01", "00", "00", "00"])]
    return f"{d[:4]}-{month}-{day}T{hour}:{minute}:{second}Z"


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in ddl.split(", "))])


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            yield path.as_py() or "", _unpacked(content.as_py() or b"")


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives (``path, content``), with identifier, time, type and digests added."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for path, content in _archives(batches):
                for offset, fields, block in parse_arc(content):
                    http = block[:5] == b"HTTP/"                      # whatever its URL looks like
                    split = HEADER_END.search(block) if http else None
                    cut = split.end() if split else len(block) if http else 0
                    payload = block[cut:]
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{offset}")
                    yield (f"<urn:uuid:{name}>", fields["URL"], fields["IP-address"], _timestamp(fields["Archive-date"]),
                           fields["Content-type"], http, block[:cut].decode("latin-1"), block, len(payload), digest(payload),
                           digest(block))
        yield from _batches(rows(), _schema(RECORD), lambda row: len(row[7]))
    return archives.select("path", "content").mapInArrow(records, RECORD)


def revisits(records: DataFrame, preferred: Column, min_bytes: int = 0) -> DataFrame:
    """``record_id, refers_to_id`` of the records that repeat another one's payload.

    Of records with equal payloads, the one with the greatest ``preferred`` is
    referred to.  Payloads of fewer than ``min_bytes`` bytes are never revisits.
    """
    known = records.where(F.col("payload_bytes") >= min_bytes).select("record_id", "payload_digest", preferred.alias("by"))
    kept = (known.groupBy("payload_digest").agg(F.max(F.struct("by", "record_id")).alias("kept"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("payload_digest", F.col("kept.record_id").alias("refers_to_id")))
    return known.join(kept, "payload_digest").where("record_id <> refers_to_id").select("record_id", "refers_to_id")


def write_warc(records: DataFrame, path: str, most: int = 0) -> None:
    """Writes records as gzipped WARC 1.0 archives below ``path``, with ``most`` records in each (0: any number)."""
    revisit = F.col("refers_to_id").isNotNull()
    head = F.encode("head", "ISO-8859-1")
    block = F.when(revisit, head).otherwise(F.col("content"))
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(F.col("http"), "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(~revisit, F.concat(F.lit("WARC-Block-Digest: sha1:"), "block_digest")),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to_id"),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.concat(F.lit("Content-Type: "), F.when(F.col("http"), "application/http; msgtype=response").otherwise(F.col("media_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    header = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))
    (records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", most).option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def parse_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``header fields, block`` of each record; names in lower case."""
    at = content.find(b"WARC/")
    while at >= 0:
        end = content.find(b"\r\n\r\n", at)
        if end < 0:
            return
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        end = start + int(fields.get("content-length") or 0)
        yield fields, content[start:end]
        at = content.find(b"WARC/", end)


def read_warc(archives: DataFrame) -> DataFrame:
    """The index of WARC archives (``path, content``).

    Digest and length describe the payload a record holds; a revisit holds none
    and has the digest from its header.  ``intact`` tells if content and header agree.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for _, content in _archives(batches):
                for fields, block in parse_warc(content):
                    http = fields.get("content-type", "").startswith("application/http")
                    split = HEADER_END.search(block) if http else None
                    cut = split.end() if split else len(block) if http else 0
                    named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    revisit = fields.get("warc-type") == "revisit"
                    found = named if revisit else digest(block[cut:])
                    yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                           fields.get("warc-date"), fields.get("warc-refers-to"), block[:cut].decode("latin-1"),
                           None if revisit else len(block) - cut, found, found == named)
        yield from _batches(rows(), _schema(ENTRY), lambda row: 500)
    return archives.select("path", "content").mapInArrow(entries, ENTRY)


def convert_archives(archives: DataFrame, path: str, preferred: Column, min_bytes: int = 0,
                     archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Converts ARC archives to WARC archives below ``path`` and returns the index read back from them.

    A WARC archive holds at most as many records as make up ``archive_bytes``
    on average.  Damaged lines are skipped and a record cut short keeps what is
    there.  An empty table of archives gives an empty index.
    """
    spark: SparkSession = archives.sparkSession
    records = read_arc(archives)
    known = stored(records.select("record_id", "payload_bytes", "payload_digest", preferred.alias("by"),
                                  F.octet_length("content").alias("size")), "archive-records")
    count, size = known.agg(F.count(F.lit(1)), F.sum("size")).first()
    # Contents meet by record id, so equal payloads are spread over all archives.
    linked = records.join(revisits(known, F.col("by"), min_bytes), "record_id", "left")
    write_warc(linked, path, max(1, archive_bytes * count // max(size or 0, 1)))
    return read_warc(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path))
