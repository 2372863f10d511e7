"""Web archives of pages: WARC records in Zstandard frames, written and read by Spark tasks.

An archive begins with a skippable frame that holds a compression dictionary; each record
is a frame of its own behind it. Archives are opened where Spark's tasks run, through
`pyarrow.fs`, so a folder can be local, on HDFS or in an object store. Both directions work
record by record and need no more memory than a batch of rows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brinelake.sources.inputs import read_input
from brinelake.storage import new_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
ARCHIVE_BYTES = 256 << 20
_SAMPLES, _SAMPLE_BYTES = 256, 8 << 10
_CHUNK = 64 << 10
_END = b"\r\n\r\n"
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(33, 127)))
RECORDS = "archive string, record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary, problem string"


class InvalidRecord(ValueError):
    """A record or frame that breaks the format."""


def _record(date: str, page_id: int | None, url: str | None, payload: bytes, digest: str, response: int | None) -> bytes:
    """One WARC record; `response` is the page that has the payload, if another one does."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    block = http + payload if response is None else http
    fields = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=_PRINTABLE),
        "WARC-Refers-To": None if response is None else f"<{_ID}{response}>",
        "WARC-Profile": None if response is None else _PROFILE,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value)]
    return "\r\n".join(lines).encode() + _END + block + _END


def _head(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    """Lower-case header fields behind a first line that begins with `first`, and what follows them."""
    head, end, rest = data.partition(_END)
    line, *fields = head.decode("utf-8", "replace").split("\r\n")
    if not end or not line.startswith(first) or not all(":" in f for f in fields):
        raise InvalidRecord(f"no valid {first} header")
    return {name.strip().lower(): value.strip() for name, _, value in (f.partition(":") for f in fields)}, rest


def _length(fields: dict[str, str]) -> int:
    if not re.fullmatch("[0-9]+", fields.get("content-length", "")):
        raise InvalidRecord("no valid Content-Length")
    return int(fields["content-length"])


def parse_record(data: bytes) -> dict[str, object]:
    """Fields of one record, after checks of its header, its lengths and a response's digest."""
    fields, rest = _head(data, "WARC/1.")
    if missing := {"warc-type", "warc-record-id", "warc-date"} - fields.keys():
        raise InvalidRecord(f"no {min(missing)}")
    if len(rest) != _length(fields) + len(_END) or not rest.endswith(_END):
        raise InvalidRecord("Content-Length differs from the block's length")
    kind, payload, size = fields["warc-type"], rest[: -len(_END)], None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("content-type", "").startswith("application/http"):
        http, payload = _head(payload, "HTTP/")
        size = _length(http)
        if kind == "response" and size != len(payload) or kind == "revisit" and payload:
            raise InvalidRecord("the payload's length differs from the HTTP header's")
    if kind == "response" and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise InvalidRecord("the payload has another digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": kind,
        "url": fields.get("warc-target-uri"),
        "payload_bytes": len(payload) if size is None else size,
        "payload_digest": digest,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload": None if kind == "revisit" else payload,
    }


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on payloads; None if they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, payloads, k=256, d=8)
    except zstandard.ZstdError:
        return None


def records(stream: BinaryIO) -> Iterator[bytes]:
    """The content of every frame behind the dictionary's, which may itself be compressed."""
    rest, known = stream.read(8), None
    if len(rest) == 8 and struct.unpack("<II", rest)[0] == DICTIONARY_FRAME:
        size = struct.unpack("<II", rest)[1]
        content, rest = stream.read(size), b""
        if len(content) < size:
            raise InvalidRecord("the dictionary is cut off")
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompress(content)
        known = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(dict_data=known) if known else zstandard.ZstdDecompressor()
    while rest := rest or stream.read(_CHUNK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (rest := rest or stream.read(_CHUNK)):
                raise InvalidRecord("the last frame is cut off")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write one record for every row of `pages` (page_id, url, html), and list the archives.

    Of the pages with equal payloads of `least_revisit_bytes` or more, the one with the largest
    page_id is stored in full. The others are revisits of it; repeated rows of that page are
    stored in full each. A null html is an empty payload. Returns archive (a path in
    `folder`) and records. Archives of failed tasks may stay in the folder, but are not listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    full = rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("pages")).where("pages > 1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        stream, name, number, written, count = None, "", 0, 0, 0
        attempt = TaskContext.get().taskAttemptId()
        try:
            for batch in batches:
                for page_id, url, payload, digest, response in zip(*(c.to_pylist() for c in batch.columns)):
                    if stream is None:
                        samples = [p.as_py()[:_SAMPLE_BYTES] for p in batch.column("payload")[:_SAMPLES]]
                        known = _dictionary(samples)
                        name, number, written, count = f"pages-{attempt}-{number}.warc.zst", number + 1, 0, 0
                        stream = files.open_output_stream(f"{root}/{name}", compression=None)
                        if known:
                            stream.write(struct.pack("<II", DICTIONARY_FRAME, len(known)) + known.as_bytes())
                        compressor = zstandard.ZstdCompressor(dict_data=known) if known else zstandard.ZstdCompressor()
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    written += stream.write(compressor.compress(_record(date, page_id, url, payload, digest, None if response == page_id else response)))
                    count += 1
                    if written >= ARCHIVE_BYTES:
                        stream.close()
                        stream = None
                        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
        finally:
            if stream is not None:
                stream.close()
        if stream is not None:
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})

    joined = rows.join(full, "digest", "left").select("page_id", "url", "payload", "digest", "response")
    return stored(joined.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of all archives (column `archive`: path or address), as the columns `RECORDS`.

    A record that fails a check has a row with the archive and the `problem`; so has an
    archive that breaks off or is no Zstandard file, behind the records before that.
    A revisit's size and digest are those of the payload it refers to. `payloads`: whether
    to return the payloads, too.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(f.split()[1], pa.string())) for f in RECORDS.split(", ")])

        def parsed(archive: str) -> Iterator[dict[str, object]]:
            files, path = FileSystem.from_uri(archive)
            with files.open_input_stream(path, compression=None) as stream:
                try:
                    for data in records(stream):
                        try:
                            found = parse_record(data)
                            yield found if payloads else found | {"payload": None}
                        except InvalidRecord as e:
                            yield {"problem": str(e)}
                except (InvalidRecord, zstandard.ZstdError) as e:
                    yield {"problem": str(e)}

        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                rows, size = [], 0
                for row in parsed(archive):
                    rows.append(row | {"archive": archive})
                    size += 500 + len(row.get("payload") or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return archives.select("archive").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archives back: each page's payload size, digest and kind of record."""
    archives = write_archives(read_input(spark, folder, "pages"), new_folder(spark, "warc"))
    page = lambda name: F.expr(f"nullif(substring({name}, {len(_ID) + 1}), '')").cast("long")
    return read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )
