"""Web archives: round trips, copies, odd values and damaged files."""

import base64
import gzip
import hashlib
import io

import pytest

from kpiwatch.llm import warc
from kpiwatch.llm.warc import ArchiveReader, read_archives, write_archives
from kpiwatch.session import new_work_dir


def archived(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload int")
    return write_archives(pages, new_work_dir(spark, "archives"), **options)


def test_every_page_comes_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "READ_BYTES", 100)
    # Made up for the test: copies, nulls, a line break in an address, text that looks like a record.
    rows = [(1, "http://a/ b\r\nX: y", "<p>é</p>", 1), (2, None, "<p>é</p>", None), (3, "u", None, 1),
            (4, "u", "", 1), (5, "u", "WARC/1.1\r\n\r\n\r\n\r\nx", 1), (6, "u", "long " * 99_999, 1),
            (7, "u", "once", 1), (7, "u", "once", 1), (None, "u", "once", 1)]
    found = {(r.record_id, r.payload_digest): r for r in read_archives(archived(spark, rows)).collect()}
    assert len(found) == 8 and all(r.intact for r in found.values())
    for page, _, html, _ in rows:
        data = (html or "").encode()
        sha1 = base64.b32encode(hashlib.sha1(data).digest()).decode()
        row = found[str(page) if page else None, sha1]
        owner = max(p for p, _, h, _ in rows if (h or "") == (html or "") and p)
        assert row.payload_bytes == len(data)
        assert (row.record_type, row.refers_to) == (("response", None) if owner == page
                                                    else ("revisit", str(owner)))
        assert row.payload == (data if owner == page else None)


def test_short_copies_are_stored_in_full(spark):
    files = archived(spark, [(1, "u", "abc", 1), (2, "u", "abc", 1), (3, "u", "abcd", 1), (4, "u", "abcd", 1)],
                     least=4)
    kinds = {r.record_id: r.record_type for r in read_archives(files, payload=False).collect()}
    assert kinds == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_a_record_is_a_gzip_member(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    files = archived(spark, [(i, "u", f"page {i}", 1) for i in range(5)]).collect()
    assert [f.records for f in files] == [1] * 5
    for file in files:
        with open(file.path.removeprefix("file:"), "rb") as stream:
            assert gzip.decompress(stream.read()).startswith(b"WARC/1.1\r\n")


def test_damage_is_reported():
    whole = warc.record("1", "u", b"first") + warc.record("2", "u", b"second")
    assert [r["payload"] for r in ArchiveReader(io.BytesIO(whole))] == [b"first", b"second"]
    with pytest.raises(ValueError):
        list(ArchiveReader(io.BytesIO(whole[:-20])))
    changed = gzip.compress(gzip.decompress(warc.record("1", "u", b"first")).replace(b"first", b"fires"))
    assert [r["intact"] for r in ArchiveReader(io.BytesIO(changed))] == [False]
    assert list(ArchiveReader(io.BytesIO(b""))) == []


def test_empty_table(spark):
    files = archived(spark, [])
    assert files.count() == 0 and read_archives(files).count() == 0
