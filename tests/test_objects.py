"""Stored objects read by their ids, and tables reduced to wanted keys before a shuffle."""

from __future__ import annotations

import os

from conftest import data_dir, multiset
from corpusforge import jobs
from corpusforge.config import Limits
from corpusforge.operators.catalog import open_objects
from corpusforge.operators.partitioning import keep_wanted
from corpusforge.plans.catalog_ingest import ingest_catalog
from corpusforge.sources.objects import ObjectStore
from corpusforge.sources.tables import read_blob_store, read_catalog


def test_ingest_from_objects_equals_ingest_from_table(spark, scratch):
    root = data_dir("odd")
    os.makedirs(scratch)
    for blob_id, payload in read_blob_store(spark, root).collect():
        with open(os.path.join(scratch, blob_id), "wb") as out:
            out.write(payload)
    with open(os.path.join(scratch, "unnamed"), "wb") as out:
        out.write(payload)
    rows = multiset(ingest_catalog(read_catalog(spark, root), ObjectStore(f"file://{scratch}")).collect())
    assert rows and rows == multiset(jobs.ingest_catalog(spark, root).collect())


def test_absent_and_broken_objects_give_no_text(spark, scratch):
    import gzip

    os.makedirs(scratch)
    whole = gzip.compress(b"LINE\n" * 12)  # made up for the test
    for name, payload in {"whole": whole, "cut": whole[:-4], "plain": b"LINE\n", "empty": b""}.items():
        with open(os.path.join(scratch, name), "wb") as out:
            out.write(payload)
    os.mkdir(os.path.join(scratch, "folder"))
    keys = spark.createDataFrame(
        [(name, "UTF-8") for name in ("whole", "cut", "plain", "empty", "folder", "absent", None)] + [("whole", None)],
        "blob_id string, src_encoding string",
    )
    got = {(r.blob_id, r.src_encoding): (r.found, r.unzipped, r.reject_reason)
           for r in open_objects(keys, ObjectStore(scratch, at_once=2), Limits()).collect()}
    assert got == {
        ("whole", "UTF-8"): (True, True, None), ("whole", None): (True, True, "unreadable"),
        **{(name, "UTF-8"): (True, False, "unreadable") for name in ("cut", "plain", "empty")},
        **{(name, "UTF-8"): (False, False, "unreadable") for name in ("folder", "absent", None)},
    }


def test_few_unwanted_rows_are_kept(spark):
    rows = spark.range(20_000).selectExpr("cast(id as string) as id", "'x' as payload").union(
        spark.createDataFrame([(None, "x")], "id string, payload string")
    )
    # Half of the wanted rows name one key.
    wanted = spark.range(2000).selectExpr("cast(if(id % 2 = 0, 7, id * 10) as string) as id")
    keys = {r.id for r in wanted.collect()}
    kept = [r.id for r in keep_wanted(rows, wanted, "id", 1 << 17).collect()]
    assert keys <= {*kept} and len(kept) == len({*kept}) and len(kept) < len(keys) + 400
    assert keep_wanted(rows, wanted.limit(0), "id", 1 << 17).count() == 0


def test_ingests_leave_out_unwanted_objects_before_the_shuffle(spark):
    root = data_dir("sf0.01")
    for df, table in ((jobs.ingest_catalog(spark, root), "payload"), (jobs.ingest_repo_tables(spark, root), "content")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "bitmap_construct_agg" in plan.lower() or "bitmapconstructagg" in plan.lower(), table
        # The filter stands below the repartitioning of the large table.
        assert plan.lower().index("repartitionbyexpression") < plan.lower().index("getbit"), table
