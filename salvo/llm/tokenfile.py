"""Token-id files of independent Zstandard frames with a seek table at the end.

Each document's ids, little-endian unsigned 32-bit integers, are one frame.
After the frames come the documents' ids in a skippable frame, and last the seek table
of the public seekable format: sizes and a checksum per frame.  A reader takes the end
of the file first, then decompresses only the frames it was asked for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zlib
import zstandard
from pyarrow import NativeFile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salvo.llm.batches import keyed_texts
from salvo.llm.files import new_file, one_task_each, open_new, open_stored
from salvo.llm.storage import stored
from salvo.llm.wordids import encoder
from salvo.session import run_dir

_END = np.array([0], dtype="<u4").tobytes()
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


def write_frames(out: NativeFile, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write ``(doc_id, ids)`` documents; returns how many documents and ids there were."""
    compressor = zstandard.ZstdCompressor(level=3)
    keys, entries, tokens = [], [], 0
    for key, ids in documents:
        frame = compressor.compress(ids)
        out.write(frame)
        keys.append(key)
        entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        tokens += len(ids) // 4
    index = np.array(keys, dtype="<i8").tobytes()
    out.write(struct.pack("<II", _SKIPPABLE, len(index)) + index)
    entries.append((len(index) + 8, 0, 0))
    table = np.array(entries, dtype=_ENTRY).tobytes() + _FOOTER.pack(len(entries), _HAS_CHECKSUMS, _SEEKABLE)
    out.write(struct.pack("<II", _SEEK_TABLE, len(table)) + table)
    return len(keys), tokens


def read_frames(file: NativeFile, wanted: set[int] | None = None) -> Iterator[tuple[int, int, bytes | None]]:
    """``doc_id, number of ids, ids`` in file order; ids only of ``wanted`` documents, or of all."""
    size = file.size()
    file.seek(size - _FOOTER.size)
    frames, _, magic = _FOOTER.unpack(file.read())
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end of the file")
    file.seek(size - _FOOTER.size - frames * _ENTRY.itemsize)
    entries = np.frombuffer(file.read(frames * _ENTRY.itemsize), _ENTRY)
    places = np.concatenate([[0], np.cumsum(entries["stored"], dtype=np.int64)]).tolist()
    file.seek(places[-2] + 8)
    keys = np.frombuffer(file.read(int(entries["stored"][-1]) - 8), "<i8").tolist()
    decompressor = zstandard.ZstdDecompressor()
    for key, place, (stored_size, length, checksum) in zip(keys, places, entries.tolist(), strict=False):
        ids = None
        if wanted is None or key in wanted:
            file.seek(place)
            ids = decompressor.decompress(file.read(stored_size))
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"document {key} is damaged")
        yield key, length // 4, ids


def write_token_files(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``docs`` and write their ids in ascending ``doc_id`` order; returns the table of files.

    Per file: ``file, first_doc_id, documents, tokens, start``, ``start`` being the ids in all files before.
    A document is its ids and an end id 0; a NULL text is empty.  An empty table gives no files.
    """
    folder = run_dir(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(vocabulary, True), []

        def documents() -> Iterator[tuple[int, bytes]]:
            for keys, texts in keyed_texts(batches):
                first.extend(keys[: 1 - len(first)])
                for key, ids in zip(keys, encode(texts), strict=True):
                    yield key, ids + _END

        address = new_file(folder, "ids.zst")
        with open_new(address) as out:
            count, tokens = write_frames(out, documents())
        if count:
            columns = [pa.array([x]) for x in (address, first[0], count, tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["file", "first_doc_id", "documents", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(
        ordered.mapInArrow(run, "file string, first_doc_id bigint, documents bigint, tokens bigint"), "token-file-table"
    )
    before = Window.orderBy("first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, each frame checked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                with open_stored(address) as file:
                    for key, count, ids in read_frames(file):
                        rows.append((key, start, count, zlib.crc32(ids)))
                        start += count
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = one_task_each(files.select("file", "start"))
    return spread.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
