"""Hot keys: one object named by a third of the catalog, one blob held by a third of the files."""

from __future__ import annotations

import datetime
import gzip

from corpusforge.config import CorpusConfig
from corpusforge.operators.repo import dedup_by_blob
from corpusforge.plans.catalog_ingest import ingest_catalog
from corpusforge.plans.repo_ingest import ingest_repo_tables
from corpusforge.schema import CATALOG_SCHEMA
from corpusforge.sources.tables import scan_repo_tables

HOT_TEXT = "       IDENTIFICATION DIVISION.\n" * 12  # made up for the test


def test_hot_object_in_catalog(spark):
    rows = []
    for i in range(3000):
        blob = "hot" if i % 3 == 0 else f"b{i}"
        rows.append((blob, "UTF-8", ["MIT"], "permissive", f"o/r{i % 50}", f"/f{i}.cbl", "COBOL", "cbl",
                     "refs/heads/main", f"rev{i}", datetime.datetime(2020, 1, 1)))
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    payloads = [("hot", gzip.compress(HOT_TEXT.encode()))] + [
        (f"b{i}", gzip.compress((f"LINE {i}\n" * 11).encode())) for i in range(3000) if i % 3
    ]
    store = spark.createDataFrame(payloads, "blob_id string, payload binary")
    out = ingest_catalog(catalog, store, ["COBOL"], CorpusConfig())
    is_hot = (out.content == HOT_TEXT).alias("is_hot")
    counts = {r["is_hot"]: r["count"] for r in out.groupBy(is_hot).count().collect()}
    assert counts == {True: 1000, False: 2000}


def test_hot_blob_in_repository_files(spark):
    files = [("o/r%d" % (i % 40), f"src/f{i}.jcl", "hot" if i % 3 == 0 else f"id{i}") for i in range(3000)]
    files_df = spark.createDataFrame(files, "repo_name string, path string, id string")
    import base64

    text = "//JOB CARD\n" * 12  # made up for the test
    contents = [(i, base64.b64encode(text.encode()).decode(), False, len(text)) for i in {f[2] for f in files}]
    contents_df = spark.createDataFrame(contents, "id string, content string, binary boolean, size bigint")
    licenses_df = spark.createDataFrame([("o/r1", "mit")], "repo_name string, license string")
    kept = {r["id"]: r["path"] for r in dedup_by_blob(files_df).collect()}
    assert kept["hot"] == max(p for _, p, i in files if i == "hot")
    assert len(kept) == 2001
    rows = ingest_repo_tables(scan_repo_tables(files_df, contents_df, licenses_df)).collect()
    assert len(rows) == 2001
