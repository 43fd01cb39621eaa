import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stockpulse.llm import archives

PAGES = "page_id long, url string, html string, digest string"


def expected(rows):
    """Size, digest and reference of every page, straight from the contract of a WARC revisit."""
    last = {}
    for page, _, html, _ in rows:
        last[html or ""] = max(page, last.get(html or "", page))
    out = []
    for page, _, html, _ in rows:
        data, kept = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((page, len(data), digest, "response" if kept == page else "revisit", None if kept == page else kept))
    return sorted(out)


def test_pages_come_back_from_the_archives(spark, tmp_path):
    # made-up pages: copies, texts that look like record boundaries, line breaks in URLs, other scripts
    trap = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc"
    htmls = [None, "", "<p>one</p>", "<p>one</p>", trap, trap, "\r\n\r\n", "漢字 🎈", "x" * 100_000, "\n"]
    urls = ["http://www.Example.org:80/a?b=1#c", None, "", "no host", "http://e.org/\r\nWARC-Type: x", "https://u:p@b.e.org", "ftp://é.org/ü"]
    rows = [(i * 7 - 20, urls[i % 7], htmls[i % 10], "clash") for i in range(200)]
    spark.createDataFrame(rows, PAGES).repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    out = archives.archived_pages(spark, str(tmp_path))
    assert out.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(tuple(r)[:5] for r in out.collect()) == expected(rows)


def test_history_is_in_order_over_all_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MERGED", 100)
    draw = random.Random(4)
    rows = [(i, f"http://h{draw.randint(0, 5)}.org/{draw.randint(0, 9)}", f"text {i}", None) for i in range(900)]
    pages = spark.createDataFrame(rows, PAGES).repartition(5)
    n = archives.write_archives(pages, "page_id", "url", "html", str(tmp_path), F.timestamp_seconds(F.col("page_id") % 7), archive_bytes=40_000)
    captures = archives.read_captures(spark, str(tmp_path))
    assert n == 900 and captures.select("archive").distinct().count() > 10
    got = [(r.url_key, r.captured, r.page_id) for r in archives.capture_history(captures, n).collect()]
    assert got == sorted(got) and {p for _, _, p in got} == set(range(900))
    # the index leads to the record
    r = captures.where("page_id = 7").first()
    with open(r.archive.removeprefix("file:"), "rb") as f:
        f.seek(r.offset)
        record = f.read(r.length)
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\ntext 7") and r.captured == "1970-01-01T00:00:00Z"


def test_damaged_payloads_are_found():
    # a made-up record whose payload was changed after its digest was taken
    digest = base64.b32encode(hashlib.sha1(b"abc").digest()).decode()
    http = "HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n"
    record = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nWARC-Date: x\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: {len(http) + 3}\r\n\r\n{http}"
    assert len(list(archives._captures("x", memoryview(f"{record}abc\r\n\r\n".encode())))) == 1
    with pytest.raises(ValueError, match="damaged"):
        list(archives._captures("x", memoryview(f"{record}abd\r\n\r\n".encode())))


def test_loser_tree():
    draw = random.Random(2)
    for k in range(9):
        runs = [sorted(draw.randint(0, 20) for _ in range(draw.randint(0, 12))) for _ in range(k)]
        assert list(archives.merge(runs)) == sorted(x for run in runs for x in run)


def test_nulls_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "none/pages.parquet"))
    assert archives.archived_pages(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame([(None, None, None, None), (None, None, "a", None), (3, None, "a", None), (3, None, "a", None)], PAGES).write.parquet(str(tmp_path / "odd/pages.parquet"))
    got = [tuple(r)[:1] + tuple(r)[3:5] for r in archives.archived_pages(spark, str(tmp_path / "odd")).collect()]
    assert sorted(got, key=str) == [(3, "response", None), (3, "response", None), (None, "response", None), (None, "revisit", 3)]
