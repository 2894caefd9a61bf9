"""Files of own formats in the shared folder, written and read by tasks.

A task that is run again writes a new file; a file counts only once the
table of files, which Spark writes with its usual commit, names it.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame


def new_file(folder: str, ending: str) -> str:
    """The address of a file that no other attempt of any task writes."""
    return f"{folder}/{uuid.uuid4().hex}.{ending}"


def open_new(address: str) -> NativeFile:
    """Open a file for writing; its folder is made when missing."""
    store, path = fs.FileSystem.from_uri(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_stored(address: str) -> NativeFile:
    """Open a stored file for reading at any place."""
    store, path = fs.FileSystem.from_uri(address)
    return store.open_input_file(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread a table of files so that each is read by its own task.

    The number is given, as Spark would otherwise merge these few short rows, and with them all reading, into one task.
    """
    return files.repartition(max(1, files.count()))
