"""Web archives: exact round trips, revisits, and segments that are out of order, repeated or missing."""

from __future__ import annotations

import base64
import gzip
import hashlib

from corvid.llm import queries, warc


def test_pages_come_back_from_archives(spark, sf0001, tmp_path):
    # Made-up pages: nulls, copies, the word that begins records, blank lines, and letters that segments cut in two.
    odd = ["", None, "x", "x", "WARC/1.1\r\n\r\nWARC/1.WARC/1.", "\r\n\r\n", "é🙂" * 40_000, "é🙂" * 40_000, "WARC/1.1\r\nContent-Length: 3\r\n\r\n" * 3_000]
    stored = [r.html for r in spark.read.parquet(f"{sf0001}/pages.parquet").select("html").collect()]
    rows = [(i, "http://a.example/\r\nx" if i % 2 else None, h) for i, h in enumerate(odd + stored)] + [(3, None, "x")]
    path = str(tmp_path / "tables")
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    found = queries.archived_pages(spark, path).collect()
    assert sorted(r.page_id for r in found) == sorted(r[0] for r in rows)
    payloads = {i: (h or "").encode() for i, _, h in rows}
    largest = {p: i for i, p in sorted(payloads.items())}
    for r in found:
        payload = payloads[r.page_id]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if r.page_id != 3:
            assert (r.record_type, r.refers_to) == (("response", None) if largest[payload] == r.page_id else ("revisit", largest[payload]))
    assert sorted((r.record_type, r.refers_to or 0) for r in found if r.page_id == 3) == [("response", 0), ("revisit", 3)]


def test_segments_are_ordered_and_verified(spark, tmp_path):
    payloads = {name: f"{name}: some text ".encode() * 50 for name in ("sound", "repeated", "missing", "short")}
    records = {n: warc.page_records(n, "http://b.example/", p, None, 300) for n, p in payloads.items()}
    del records["missing"][1], records["short"][-1]
    records["repeated"].append(records["repeated"][1])
    folder = tmp_path / "archives"
    folder.mkdir()
    mixed = [r for chain in records.values() for r in reversed(chain)]
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <i>\r\nContent-Length: 4\r\n\r\nsoft"
    for name, part in (("a", [info, *mixed[::2]]), ("b", mixed[1::2])):
        # A member per record, as archives usually have, and a last record that breaks off.
        (folder / f"{name}.warc.gz").write_bytes(b"".join(gzip.compress(r + b"\r\n\r\n") for r in [*part, mixed[0][:80]]))
    found = {r.record_id: r for r in warc.read_archives(spark, str(folder)).collect()}
    assert found["i"].payload == b"soft" and found["i"].record_type == "warcinfo"
    for name, payload in payloads.items():
        whole = name in ("sound", "repeated")
        assert (found[name].whole, found[name].payload) == (whole, payload if whole else None), name


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "tables")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    assert queries.archived_pages(spark, path).count() == 0


def test_broken_chunks():
    assert warc.dechunked(warc.chunked(b"a" * 40_000)) == b"a" * 40_000
    assert warc.dechunked(b"3;note=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    for body in (b"", b"5\r\nabc\r\n0\r\n\r\n", b"zz\r\n", b"3\r\nabc\r\n"):
        assert warc.dechunked(body) is None
