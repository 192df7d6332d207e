import gzip
import hashlib

import pyarrow as pa

from rillet.llm import warc


def _member(n, payload):
    return warc.record_member(f"urn:page:{n}", "http://a.test/\r\n%é", payload, hashlib.sha1(payload).hexdigest(), len(payload), None)


def test_every_split_of_a_file_yields_each_record_once():
    payloads = [b"", b"x" * 3000, warc.GZIP_MAGIC * 50, gzip.compress(b"no record"), b"a\r\n\r\nb", bytes(range(256)) * 40]
    junk = warc.GZIP_MAGIC + b"chance bytes"
    data = b"".join(_member(i, p) for i, p in enumerate(payloads)) + junk + _member(6, b"last") + junk
    source = pa.BufferReader(data)
    for step in (1, 7, 100, 1000, len(data)):
        found = [r for start in range(0, len(data), step) for r in warc.records_in_range(source, start, min(start + step, len(data)))]
        assert [r["record_id"] for r in found] == [f"urn:page:{i}" for i in range(7)]
        assert [r["payload"] for r in found] == [*payloads, b"last"]
        assert found[0]["target_uri"] == "http://a.test/\r\n%é"
    assert gzip.decompress(_member(1, b"body")).endswith(b"\r\n\r\nbody\r\n\r\n")


def _expected(rows):
    large = {}
    for r in rows:
        body = (r.html or "").encode()
        if len(body) >= 1000 and r.page_id is not None:
            large[body] = max(large.get(body, r.page_id), r.page_id)
    for r in rows:
        body = (r.html or "").encode()
        newest = large.get(body, r.page_id)
        revisit = r.page_id is not None and newest != r.page_id
        yield (r.page_id, len(body), hashlib.sha1(body).hexdigest(), "revisit" if revisit else "response", newest if revisit else None)


def test_pages_survive_the_round_trip(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(warc.read_archives, "__defaults__", (50_000,))
    rows = spark.read.parquet(f"{odd_dir}/pages.parquet").collect()
    got = warc.archived_pages(spark, odd_dir).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_expected(rows), key=str)


def test_copies_nulls_and_repeated_rows(spark, tmp_path):
    body = "é" * 600
    rows = [(1, "u", body, 1), (5, None, body, 1), (5, None, body, 1), (None, "u", body, 1), (2, "u", "short", 1), (3, "u", "short", 1), (4, "u", None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload long")
    archives = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "w"))
    got = sorted((r.record_id[9:], r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(archives, 100).collect())
    assert got == [("1", "revisit", "urn:page:5", 1200), ("2", "response", None, 5), ("3", "response", None, 5), ("4", "response", None, 0),
                   ("5", "response", None, 1200), ("5", "response", None, 1200), ("none", "response", None, 1200)]
    empty = warc.write_archives(warc.mark_revisits(pages.limit(0)), str(tmp_path / "e"))
    assert warc.read_archives(empty).count() == 0
