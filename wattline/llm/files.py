"""Files that tasks write and read themselves, in a folder every executor shares."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS or an object store) and the path in it."""
    if path.startswith("file:"):
        path = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file under ``folder`` and its path.

    The name is unique, so a task that runs again writes another file; only
    files that a finished task reports count.
    """
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, place = locate(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(place, compression=None)


def read(path: str) -> pa.NativeFile:
    """An existing file, open for reading at any place."""
    system, place = locate(path)
    return system.open_input_file(place)


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, written to a new ``folder`` and read from there: what builds on them never works them out again."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
