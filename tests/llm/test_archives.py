"""Archives: round trips, revisits, framing and damage. All pages are made up for the tests."""

import base64
import gzip
import hashlib
import io

import pytest

from tablewright.llm import archives
from tablewright.llm.archives import encode_record, read_archives, read_records, write_archives

PAGES = "page_id long, url string, html string, key string, payload int"


def make(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], PAGES)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_every_page_comes_back(spark, tmp_path):
    long = "<p>ä long page</p>\r\n\r\n" * 200_000
    rows = [(i, f"http://a.test/{i}", f"page {i % 7}") for i in range(60)]
    rows += [(100, None, None), (101, "x", ""), (102, "http://a.test/ü\r\nWARC-Type: x", "WARC/1.1\r\n\r\n"), (103, "u", long), (None, "u", "alone"), (None, "u", "page 3"), (55, "twice", "page 6"), (55, "twice", "page 6")]
    written = write_archives(make(spark, rows).repartition(5), str(tmp_path / "a"), archive_bytes=2000)
    assert written.count() > 5 and written.agg({"records": "sum"}).first()[0] == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    found = read_archives(written).collect()
    assert len(found) == len(rows) and all(r.intact for r in found)
    name = lambda i: "urn:page:" + ("" if i is None else str(i))
    expected = []
    for i, _, html in rows:
        keep = last[html or ""]
        revisit = keep >= 0 and keep != i
        payload = None if revisit else (html or "").encode()
        expected.append((name(i), "revisit" if revisit else "response", name(keep) if revisit else None, digest(html), len((html or "").encode()), payload))
    got = [(r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r.target_uri for r in found if r.record_id == "urn:page:102"} == {"http://a.test/%C3%BC%0D%0AWARC-Type:%20x"}


def test_no_pages(spark, tmp_path):
    written = write_archives(make(spark, []), str(tmp_path / "a"))
    assert written.count() == 0 and read_archives(written).count() == 0


def member(payload=b"body", **changes):
    page = {"page_id": 1, "url": "u", "payload": payload, "refers_to": None, "refers_to_url": None} | changes
    return encode_record(page, "2020-01-01T00:00:00Z")


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_records_are_framed_whatever_the_pieces(monkeypatch, piece):
    monkeypatch.setattr(archives, "PIECE", piece)
    payloads = [b"", b"one", b"\r\n\r\n" * 5, bytes(range(256)) * 3]
    records = list(read_records(io.BytesIO(b"".join(map(member, payloads)))))
    assert [r.payload for r in records] == payloads and all(r.intact for r in records)
    assert gzip.decompress(member(b"one")).endswith(b"\r\n\r\none\r\n\r\n")


def test_damage_is_noticed():
    changed = gzip.compress(gzip.decompress(member(b"body")).replace(b"body", b"b0dy"))
    assert [r.intact for r in read_records(io.BytesIO(changed + member()))] == [False, True]
    longer = gzip.compress(gzip.decompress(member(b"body")).replace(b"body", b"body!"))
    for broken in (member()[:-9], member() + member()[:40], longer):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(broken)))


def test_other_records():
    plain = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 9\r\n\r\nisPart: x\r\n\r\n"
    (record,) = read_records(io.BytesIO(gzip.compress(plain)))
    assert (record.record_type, record.payload, record.intact, record.record_id) == ("warcinfo", b"isPart: x", None, None)
