"""Single objects of a store, opened by name from within tasks.

Spark's readers list what they read.  Where each row names its own object,
tasks open the store themselves, through the file systems that Arrow has:
shared folders, S3, Google storage and HDFS.  Credentials come from the
executors' environment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from corpusforge.functions.codecs import read_payload
from corpusforge.session import ship_package

# Opened texts go back to Spark in groups of about so many characters.
_GROUP_CHARS = 16 << 20


class ObjectStore(NamedTuple):
    """A location that holds one object per blob id, named by the id alone.

    Each task reads ``at_once`` objects at a time, since a read mostly waits.
    """

    root: str
    at_once: int = 16


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``location``, a path or uri as Spark takes them, and the path within it."""
    uri = re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", location)).rstrip("/")
    return fs.FileSystem.from_uri(uri)


def read_objects(keys: DataFrame, store: ObjectStore) -> DataFrame:
    """Open the object that each row ``blob_id, src_encoding`` names; nothing else in the store is read or listed.

    Adds ``found`` (the object could be read), ``unzipped`` (it is one
    complete gzip stream) and ``content`` (its strict decoding, or NULL).  No
    failure of a single object stops the job.  ``keys`` should be distinct and
    spread over the tasks, as each row costs one read.
    """
    ship_package(keys.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_store(store.root)

        def open_one(key: tuple[str | None, str | None]) -> tuple:
            blob_id, encoding = key
            try:
                with files.open_input_stream(f"{root}/{blob_id}", compression=None) as stream:
                    payload = stream.read() if blob_id else None
            except OSError:
                payload = None
            return blob_id, encoding, payload is not None, *read_payload(payload, encoding)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*rows)]
            kinds = (pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        names = ["blob_id", "src_encoding", "found", "unzipped", "content"]
        with ThreadPoolExecutor(store.at_once) as pool:
            for batch in batches:
                wanted = [*zip(*(c.to_pylist() for c in batch.columns), strict=True)]
                opened, chars = [], 0
                # A few at a time, so that only those wait in memory.
                for i in range(0, len(wanted), store.at_once):
                    for row in pool.map(open_one, wanted[i : i + store.at_once]):
                        opened.append(row)
                        chars += len(row[4] or "")
                    if chars >= _GROUP_CHARS:
                        yield batch_of(opened)
                        opened, chars = [], 0
                if opened:
                    yield batch_of(opened)

    return keys.select("blob_id", "src_encoding").mapInArrow(
        read, "blob_id string, src_encoding string, found boolean, unzipped boolean, content string"
    )
