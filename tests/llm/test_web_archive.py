"""Archives: everything written comes back, brought together by capture. All pages are made up."""

from __future__ import annotations

import gzip
import hashlib

from pyspark.sql import functions as F

from riskledger.llm.web_archive import (assemble_transactions, mark_revisits, parse_archive, read_archives,
                                        write_archives)

PAGE = "page_id long, url string, html string, digest string"
LONG = "<p>é long\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n</p>" * 40


def test_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", LONG), (7, "http://b/", LONG), (3, "http://c/\r\nX: 1", LONG), (4, "http://d/", "short"),
             (5, "http://e/", "short"), (6, None, None), (8, "http://f/", ""), (9, "http://g/", "\x00\r\n\r\n"),
             (10, "http://h/", "z" * 300_000), (None, "http://i/", "no id"), (-2, "http://j/", "q" * 1000),
             (11, "http://k/", "twice"), (11, "http://k/", "twice")]
    table = spark.createDataFrame([(*p, "x") for p in pages], PAGE)
    write_archives(mark_revisits(table), str(tmp_path / "warc"))
    rows = assemble_transactions(read_archives(spark, str(tmp_path / "warc"))).collect()
    assert len(rows) == len(pages)
    got = []
    for r in rows:
        page = bytes(r["metadata"]["content"]).decode().removeprefix("page: ").strip()
        assert r["request"]["concurrent_to"] == r["metadata"]["concurrent_to"] == r["response"]["record_id"]
        assert bytes(r["request"]["content"]) == b""
        got.append((int(page) if page else None, r["response"]["type"], r["response"]["payload_bytes"],
                    r["response"]["payload_digest"], r["response"]["refers_to"],
                    None if r["response"]["type"] == "revisit" else bytes(r["response"]["content"]).decode()))
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        digest = hashlib.sha1(data).hexdigest()
        again = html == LONG and page_id != 7
        want.append((page_id, "revisit" if again else "response", len(data), digest,
                     f"urn:capture:7:{digest}" if again else None, None if again else html or ""))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_missing_parts_and_empty_archives(spark, tmp_path):
    records = spark.createDataFrame(
        [("a", "response", None), ("a:r", "request", "a"), ("b:m", "metadata", "b"), ("i", "warcinfo", None)],
        "record_id string, type string, concurrent_to string").withColumn("target_uri", F.lit("u"))
    rows = {r["record_id"]: r for r in assemble_transactions(records).collect()}
    assert rows["a"]["request"]["record_id"] == "a:r" and rows["a"]["metadata"] is None
    assert rows["b"]["response"] is None and set(rows) == {"a", "b"}
    write_archives(mark_revisits(spark.createDataFrame([], PAGE)), str(tmp_path / "none"))
    assert assemble_transactions(read_archives(spark, str(tmp_path / "none"))).count() == 0


def test_records_of_other_writers():
    block = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\nhello"
    one = (b"WARC/1.1\r\nwarc-type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Type: application/http; msgtype=response"
           b"\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(block), block))
    for data in (one * 2, gzip.compress(one) * 2, one * 2 + one[:-20]):
        assert [(r[0], r[-2], r[-1]) for r in parse_archive(data, True)] == [("urn:x", 5, b"hello")] * 2
    assert list(parse_archive(b"", True)) == []
