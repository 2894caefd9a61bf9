"""Write web pages to WARC archives whose records share a Zstandard dictionary.

A dictionary is trained on a sample of the records.  Every archive starts with it in a
skippable frame, and each record is a frame of its own, compressed with the
dictionary, so that readers can take single records.  A page whose payload another page
already has is written as a ``revisit`` record, without the payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salvo.llm.exact_dedup import sha256_of
from salvo.llm.files import new_file, one_task_each, open_new, open_stored
from salvo.llm.storage import stored
from salvo.session import run_dir

_DICTIONARY_FRAME = 0x184D2A5D
_DICTIONARY_BYTES = 112_640
_SAMPLE_BYTES = 1 << 16
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record of a page (``page_id, url, html, digest, refers_to``)."""
    payload = (page["html"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    original = page["refers_to"]
    block = http.encode() + (payload if original is None else b"")
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": _REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The record's WARC fields, its HTTP fields and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archive(out: NativeFile, records: Iterator[bytes], dictionary: bytes) -> int:
    """Write an archive; returns its number of records.  An empty ``dictionary`` is left out."""
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
    if dictionary:
        out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
    count = 0
    for record in records:
        out.write(compressor.compress(record))
        count += 1
    return count


def read_archive(file: NativeFile) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    data, shared = file.read(8), None
    if len(data) == 8 and struct.unpack("<II", data)[0] == _DICTIONARY_FRAME:
        shared = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", data)[1]))
        data = b""
    decompressor = zstandard.ZstdDecompressor(dict_data=shared)
    frame, parts = decompressor.decompressobj(), []
    while data or (data := file.read(1 << 20)):
        parts.append(frame.decompress(data))
        data = b""
        if frame.eof:
            yield b"".join(parts)
            data, frame, parts = frame.unused_data, decompressor.decompressobj(), []


def _dictionary(pages: DataFrame, date: str, sample: int) -> bytes:
    """A dictionary trained on about ``sample`` whole records of at most 64 KiB; empty for too few records."""
    small = pages.filter(F.octet_length("html") <= _SAMPLE_BYTES)
    chosen = small.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    records = small.join(F.broadcast(chosen), "page_id", "left_semi").limit(sample).toLocalIterator()
    samples = [record_bytes(r.asDict() | {"digest": "", "refers_to": None}, date) for r in records]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=200, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(
    pages: DataFrame, *, least_revisit: int = 100, sample: int = 1000, date: datetime | None = None
) -> DataFrame:
    """Archive ``pages`` (``page_id, url, html``); returns the table of files: ``file, records``.

    Of equal payloads of at least ``least_revisit`` bytes, the page with the smallest id
    holds the payload and the others refer to it.  A NULL page is empty, a NULL url is
    written empty.  An empty table gives no files.
    """
    spark = pages.sparkSession
    folder = run_dir(spark, "archives")
    date = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html")
    html = F.coalesce("html", F.lit(""))
    payloads = stored(
        pages.select("page_id", sha256_of(html).alias("digest"), F.octet_length(html).alias("size")), "payloads"
    )
    firsts = payloads.filter(F.col("size") >= least_revisit).groupBy("digest").agg(F.min("page_id").alias("first"))
    known = payloads.join(firsts, "digest", "left").select(
        "page_id", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )
    dictionary = spark.sparkContext.broadcast(_dictionary(pages, date, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        address = new_file(folder, "warc.zst")
        records = (record_bytes(page, date) for batch in _chain(first, batches) for page in _rows(batch))
        with open_new(address) as out:
            count = write_archive(out, records, dictionary.value)
        yield pa.RecordBatch.from_arrays([pa.array([address]), pa.array([count])], ["file", "records"])

    return stored(pages.join(known, "page_id").mapInArrow(run, "file string, records bigint"), "archive-table")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The batch's rows, few at a time."""
    for at in range(0, batch.num_rows, 64):
        yield from batch.slice(at, 64).to_pylist()


def read_archives(files: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every archived record.

    A response's size and digest are taken from its payload, and a digest that differs from
    the record's own is an error.  A revisit's are those that its record states.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                with open_stored(address) as file:
                    rows = [_described(record) for record in read_archive(file)]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                )

    return one_task_each(files.select("file")).mapInArrow(
        run,
        "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    )


def _described(record: bytes) -> tuple[int, int, str, str, int | None]:
    fields, http, payload = parse_record(record)
    page, digest, size = _page_id(fields["WARC-Record-ID"]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), len(payload)
    if fields["WARC-Type"] == "revisit":
        return page, int(http["Content-Length"]), digest, "revisit", _page_id(fields["WARC-Refers-To"])
    if hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"page {page} is damaged")
    return page, size, digest, "response", None


def _page_id(address: str) -> int:
    return int(address.removeprefix("<urn:page:").removesuffix(">"))
