"""Named files on shared storage, written and read by tasks.

Spark names the files it writes itself. Where a consumer expects a certain
name or format, tasks write through ``pyarrow.fs``, which reaches local paths
and ``file``, ``s3``, ``gs`` and ``hdfs`` URIs.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docket.session import ship_package, writer_tasks


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` and the path within it. A scheme
    that cannot be reached raises, rather than ending up on a local disk."""
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return fs.LocalFileSystem(), path
    path = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


@contextmanager
def new_file(path: str):
    """Open ``path`` for writing bytes; it appears under its name only when
    complete, so a task that dies or runs twice leaves one whole file."""
    store, name = resolve(path)
    store.create_dir(posixpath.dirname(name), recursive=True)
    part = f"{posixpath.dirname(name)}/_{posixpath.basename(name)}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, buffer_size=1 << 16) as out:
        yield out
    store.move(part, name)


@contextmanager
def new_files(folder: str):
    """For a task that writes many files: a function that opens a new file of
    ``folder`` by its name, as ``new_file`` does.

    Tasks that begin files in the same folder wait for each other. So each task
    begins them in a folder of its own, which it removes at the end.
    """
    store, place = resolve(folder)
    own = f"{place}/_{uuid.uuid4().hex}"
    made = set()

    @contextmanager
    def new(name: str):
        path = f"{place}/{name}"
        for needed in {own, posixpath.dirname(path)} - made:
            store.create_dir(needed, recursive=True)
            made.add(needed)
        part = f"{own}/{uuid.uuid4().hex}"
        with store.open_output_stream(part, buffer_size=1 << 16) as out:
            yield out
        store.move(part, path)

    try:
        yield new
    finally:
        if own in made:
            store.delete_dir(own)


def open_file(path: str):
    """Open ``path`` for random reads."""
    store, name = resolve(path)
    return store.open_input_file(name)


def write_named(rows: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file ``name`` in ``folder``."""

    def write(part) -> None:
        with new_files(folder) as new:
            for row in part:
                with new(row["name"]) as out:
                    out.write(row["content"].encode())

    ship_package(rows.sparkSession)
    rows.select("name", "content").foreachPartition(write)


def write_named_lines(lines: DataFrame, folder: str, order: str, header: str) -> None:
    """Write the ``value`` of all rows with the same ``name`` to one file of
    that name in ``folder``, sorted by ``order`` and led by ``header``.

    Spark sorts, and a task passes one line at a time on to the file, so a file
    may be larger than memory.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["name"].to_pylist(), batch["value"].to_pylist()))
        with new_files(folder) as new:
            for name, same in groupby(rows, key=itemgetter(0)):
                with new(name) as out:
                    out.write(f"{header}\n".encode())
                    for _, value in same:
                        out.write(f"{value}\n".encode())
        yield from ()

    ship_package(lines.sparkSession)
    (lines.repartition(writer_tasks(lines.sparkSession), "name").sortWithinPartitions("name", order)
     .select("name", "value").mapInArrow(write, "name string").count())


def _decoded(name: str) -> Column:
    """Spark gives file names URL-encoded, but for the plus sign."""
    return F.url_decode(F.replace(F.col(name), F.lit("+"), F.lit("%2B")))


def source_file() -> Column:
    """The path of the file that a row was read from."""
    return _decoded("_metadata.file_path")


def file_stem(suffix: str) -> Column:
    """The name, without ``suffix``, of the file that a row was read from."""
    name = _decoded("_metadata.file_name")
    return F.when(F.endswith(name, F.lit(suffix)), F.left(name, F.length(name) - len(suffix))).otherwise(name)
