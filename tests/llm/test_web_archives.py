"""ARC archives of both versions, damaged ones, and the WARC archives made from them."""

import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from tidewater.llm.web_archives import convert_archives, parse_arc, parse_warc

V1 = b"1 0 Org\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Org\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def record(url, date, block, more=b""):
    return b"%b 192.0.2.1 %b text/html %b%d\n%b\n" % (url, date, more, len(block), block)


def archive(version, *records):
    return b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain %d\n%b\n" % (len(version), version) + b"".join(records)


def page(body, extra=b""):
    return b"HTTP/1.0 200 OK\r\nContent-Type: text/html%b\r\n\r\n%b" % (extra, body)


def sha(body):
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_headers_of_both_versions_and_damage():
    one = archive(V1, record(b"http://a/b c", b"19991231235959", b"x\ny"), b"not a header\n", record(b"dns:a", b"1999", b""))
    assert [(f["URL"], f["Archive-date"], b) for _, f, b in parse_arc(one)] == [
        ("http://a/b c", "19991231235959", b"x\ny"), ("dns:a", "1999", b"")]
    two = archive(V2, record(b"http://a/", b"19991231235959", b"body", b"200 - - 0 x.arc "))
    (_, fields, body), = parse_arc(two)
    assert fields["Result-code"] == "200" and body == b"body"
    assert [b for *_, b in parse_arc(two[:-3])] == [b"bo"] and list(parse_arc(b"")) == []


def test_conversion_round_trip(spark, scratch):
    bodies = [b"same \xff bytes", b"same \xff bytes", b"", "ü".encode() * 5000, b"\r\n\r\nWARC/1.0\r\n\r\n", b"same \xff bytes"]
    records = [record(b"http://site/%d" % i, b"2001020304050%d" % i, page(b)) for i, b in enumerate(bodies)]
    rows = [("one", archive(V1, *records[:3])), ("two", gzip.compress(archive(V1, *records[3:]))),
            ("three", archive(V1, record(b"dns:site", b"2001", b"plain"))), ("four", None)]
    df = spark.createDataFrame(rows, "path string, content binary").selectExpr("*", "1 as url")
    index = {r["url"]: r for r in convert_archives(df, scratch + "/warc", F.col("url")).collect()}
    assert len(index) == 7 and all(r["intact"] for r in index.values())
    for i, body in enumerate(bodies):
        r = index[f"http://site/{i}"]
        assert r["payload_digest"] == sha(body) and r["date"] == f"2001-02-03T04:05:0{i}Z"
        if i in (0, 1):
            assert r["record_type"] == "revisit" and r["refers_to_id"] == index["http://site/5"]["record_id"]
        else:
            assert r["record_type"] == "response" and r["payload_bytes"] == len(body)
    assert index["dns:site"]["record_type"] == "resource" and index["dns:site"]["date"] == "2001-01-01T00:00:00Z"
    assert convert_archives(df.where("false"), scratch + "/none", F.col("url")).count() == 0


def test_a_warc_record_inside_a_payload_is_no_record():
    block = b"WARC/1.0\r\n\r\nx"
    content = b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block)
    assert [b for _, b in parse_warc(content)] == [block]


def test_any_url_and_archives_of_bounded_size(spark, scratch):
    urls = [b"ftp://a/x", b"//a/b", b"a.example/x", b"", b"filedesc:x", b"WARC/1.0", "ü ü".encode()]
    records = [record(u, b"2001", page(b"%d" % (i % 3) * 1000)) for i, u in enumerate(urls)]
    df = spark.createDataFrame([("one", archive(V1, *records))], "path string, content binary")
    index = convert_archives(df, scratch + "/warc", F.col("url"), archive_bytes=2000).collect()
    assert sorted((r["url"].encode(), r["payload_digest"]) for r in index) == sorted(
        (u, sha(b"%d" % (i % 3) * 1000)) for i, u in enumerate(urls))
    assert all(r["intact"] and "200 OK" in r["head"] for r in index)
    assert sorted(r["record_type"] for r in index) == ["response"] * 3 + ["revisit"] * 4
    files = [gzip.decompress(f.read_bytes()) for f in Path(scratch, "warc").glob("part-*")]
    assert len(files) > 1 and max(map(len, files)) < len(b"".join(files))
