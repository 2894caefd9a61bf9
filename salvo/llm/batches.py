"""Cut batches of texts into groups that need little memory at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_GROUP = 1 << 20
#: Rows turned into Python strings at once.
_ROWS = 1024


def by_size(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about a million characters; a longer text comes alone or last."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def keyed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of two-column batches, in groups by size; a NULL text is empty."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            keys, at = part.column(0).to_pylist(), 0
            for group in by_size([t or "" for t in part.column(1).to_pylist()]):
                yield keys[at : at + len(group)], group
                at += len(group)
