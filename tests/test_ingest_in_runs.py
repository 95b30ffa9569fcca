"""Objects that a store could not give are read by a later run, and only those."""

from __future__ import annotations

import datetime
import gzip

import pytest

from corpusforge.plans.catalog_ingest import ingest_in_runs, read_runs
from corpusforge.schema import CATALOG_SCHEMA
from corpusforge.sources.objects import ObjectStore, open_store


def text_of(name):
    return f"LINE {name}\n" * 11  # made up for the test


def put(root, name, payload):
    store, folder = open_store(root)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
        out.write(payload)


def test_later_runs_add_what_was_missed(spark, scratch):
    rows = [
        (blob, charset, ["MIT"], "permissive", "o/r", f"/{blob}.cbl", "COBOL", "cbl", "main", "rev", datetime.datetime(2020, 1, 1))
        for blob, charset in [("a", "UTF-8"), ("b", "UTF-8"), ("b", "UTF-8"), ("cut", "UTF-8"), ("odd", "none"), ("gone", "UTF-8"), ("short", "UTF-8")]
    ]
    catalog, store, output = spark.createDataFrame(rows, CATALOG_SCHEMA), f"{scratch}/objects", f"{scratch}/runs"
    with pytest.raises(FileNotFoundError):
        read_runs(spark, output)

    def run():
        return sorted((r.run, r.content) for r in ingest_in_runs(output, catalog, ObjectStore(store), ["COBOL"]).collect())

    for name in ("a", "odd"):
        put(store, name, gzip.compress(text_of(name).encode()))
    put(store, "cut", gzip.compress(text_of("cut").encode())[:-9])
    put(store, "short", gzip.compress(b"one line"))
    first = [(1, text_of("a"))]
    assert run() == first
    # An object read before is not opened again, though it has changed since.
    put(store, "a", gzip.compress(text_of("changed").encode()))
    for name in ("b", "cut"):
        put(store, name, gzip.compress(text_of(name).encode()))
    both = first + [(2, text_of("b"))] * 2 + [(2, text_of("cut"))]
    assert run() == both
    assert run() == both
