"""WARC round trip with made-up pages, and damaged records."""

import base64
import gzip
import hashlib

import pytest

from stridegrid.llm.warc import members, parse, read_archives, record, write_archives


def test_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "a\r\n\r\nb", "<p>é</p>", "x" * 300_000, "\0", "<p>é</p>"]
    rows = [(i, None if i == 2 else f"http://h.example/ü {i}\r\n", h, 7) for i, h in enumerate(html)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int"), str(tmp_path / "w"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        last = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        r = got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last)) and r.intact
        assert r.payload == (payload if i == last else None)
    files = list((tmp_path / "w").glob("part-*"))
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC/1.1") for f in files) == len(html)


def test_damage_is_told():
    whole = record(1, "u", b"payload", None)
    assert parse(next(members(whole)))["intact"]
    assert not parse(gzip.decompress(whole).replace(b"payload", b"pAyload"))["intact"]  # deliberately corrupted
    with pytest.raises(EOFError):
        list(members(whole[:-20]))


def test_pages_without_an_id_keep_their_payload(spark, tmp_path):
    pages = spark.createDataFrame([(None, "u", "same"), (None, "v", "same"), (3, "w", "same")], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "w"))
    got = {(r.page_id, r.url, r.record_type, r.payload) for r in read_archives(spark, str(tmp_path / "w")).collect()}
    assert got == {(None, "u", "response", b"same"), (None, "v", "response", b"same"), (3, "w", "response", b"same")}
