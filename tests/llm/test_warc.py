from __future__ import annotations

import base64
import gzip
import hashlib

from pyspark.sql import functions as F

from plandelta.llm.warc import read_warc, with_revisits, write_warc

HTML = "<p>Grüße\r\n\r\nWARC/1.1\r\n</p>"
ROWS = [(1, "http://a.example/x y", HTML), (4, "http://b.example/", HTML), (4, "http://b.example/", HTML), (2, None, None), (3, "u", ""),
        (5, "http://c.example/", "x" * 300_000), (None, "http://d.example/", "lone")]


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*r, "old") for r in ROWS], "page_id long, url string, html string, digest string")
    write_warc(with_revisits(pages), f"file://{tmp_path}/w")
    got = read_warc(spark, f"file://{tmp_path}/w")
    text = {r.record_id: r for r in got.collect()}
    assert got.count() == len(ROWS)
    for key, _, html in ROWS:
        row = text[f"<urn:page:{'' if key is None else key}>"]
        refers = {1: "<urn:page:4>", 2: "<urn:page:3>"}.get(key)
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert row.payload_digest == "sha1:" + digest(html) and row.payload_length == len((html or "").encode())
        assert bytes(row.payload) == (b"" if refers else (html or "").encode())
    assert with_revisits(pages, min_bytes=1).where("refers_to is not null").count() == 1


def test_filters_skip_records(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    write_warc(with_revisits(pages), f"file://{tmp_path}/w")
    part = read_warc(spark, f"file://{tmp_path}/w", payload=False).where((F.col("record_type") == "revisit") & F.col("target_uri").startswith("http"))
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "Filter" not in plan.split("BatchScan")[0]
    assert [(r.record_id, r.payload) for r in part.collect()] == [("<urn:page:1>", None)]


def test_compressed_archives_and_other_records(spark, tmp_path):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(info))
    assert [(r.record_type, bytes(r.payload)) for r in read_warc(spark, str(tmp_path / "a.warc.gz")).collect()] == [("warcinfo", b"hello")] * 2


def test_no_pages(spark, tmp_path):
    write_warc(with_revisits(spark.createDataFrame([], "page_id long, url string, html string")), f"file://{tmp_path}/w")
    assert read_warc(spark, f"file://{tmp_path}/w").count() == 0
