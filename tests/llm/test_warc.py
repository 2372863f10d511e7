import hashlib
import io
import struct
from base64 import b32encode

import pytest
import zstandard

from brinelake.llm import warc
from brinelake.llm.warc import DICTIONARY_FRAME, InvalidRecord, parse_record, read_archives, records, write_archives

PAGES = [(1, "http://a/é", "<p>one</p>" * 50), (2, None, "<p>one</p>" * 50), (3, "http://c", None), (4, "http://d", ""), (5, "http://e\r\nX: y", "<p>ñ</p>"), (None, "http://f", "<p>one</p>" * 50), (6, "", "x" * 300_000)]


def test_pages_come_back(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = {r["record_id"]: r for r in read_archives(write_archives(pages, str(tmp_path))).collect()}
    assert len(got) == len(PAGES) and all(r["problem"] is None for r in got.values())
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        row = got[f"urn:page:{'' if page_id is None else page_id}"]
        first = {"<p>one</p>" * 50: 2, "": 4}.get(html or "", page_id)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert row["record_type"] == ("response" if first == page_id else "revisit")
        assert row["refers_to"] == (None if first == page_id else f"urn:page:{first}")
        assert row["payload"] == (data if first == page_id else None)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    got = read_archives(write_archives(pages, str(tmp_path), least_revisit_bytes=1_000), payloads=False).collect()
    assert {r["record_type"] for r in got} == {"response"} and {r["payload"] for r in got} == {None}


def test_archives_of_a_task_keep_all_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)  # an archive for each page
    rows = [(i, "http://a", f"<p>{n}</p>") for n, i in enumerate([None, None, 3, 3, 3])]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), str(tmp_path))
    assert archives.select("archive").distinct().count() == 5
    assert {r["payload"] for r in read_archives(archives).collect()} == {html.encode() for *_, html in rows}


def test_no_pages(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))).count() == 0


def record(body=b"hello", length=None):
    return b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(body) if length is None else length, body)


def test_dictionary_frame_may_be_compressed():
    samples = [b"record number %d of the archive" % i * 20 for i in range(300)]
    known = zstandard.train_dictionary(4096, samples, k=64, d=8)
    for content in (known.as_bytes(), zstandard.compress(known.as_bytes())):
        frames = b"".join(zstandard.ZstdCompressor(dict_data=known).compress(s) for s in samples)
        assert [*records(io.BytesIO(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + frames))] == samples


def test_broken_records_are_told(spark, tmp_path):
    assert parse_record(record())["payload"] == b"hello"
    # Records damaged on purpose: a wrong length, no header, a missing end.
    for bad in (record(length=4), b"GET / HTTP/1.1\r\n\r\n", record()[:-1]):
        with pytest.raises(InvalidRecord):
            parse_record(bad)
    whole = b"".join(map(zstandard.compress, (record(), record(length=9), record())))
    for name, data in {"whole": whole, "cut": whole[:-5]}.items():
        (tmp_path / name).write_bytes(data)
    archives = spark.createDataFrame([(str(tmp_path / name),) for name in ("whole", "cut")], "archive string")
    problems = sorted((r["archive"][-5:], r["problem"] is None) for r in read_archives(archives).collect())
    assert problems == sorted([("whole", True), ("whole", False), ("whole", True)] + [(str(tmp_path / "cut")[-5:], ok) for ok in (True, False, False)])
