"""Small end-to-end cases built here: one file through each ingest, and builds of 0 to 3 inputs."""

from __future__ import annotations

import base64
import datetime
import gzip
import os

from corpusforge.plans.build import build_corpus
from corpusforge.plans.catalog_ingest import ingest_catalog
from corpusforge.plans.repo_ingest import ingest_repo_tables
from corpusforge.operators.gate import size_gate
from corpusforge.schema import CATALOG_SCHEMA
from corpusforge.sources.tables import scan_repo_tables

WORDS = "\n".join(["word"] * 20)  # made-up file content for the tests


def catalog_row(blob_id, language, extension):
    return (blob_id, "utf-8", ["MIT"], "MIT", "o/r", f"/{blob_id}{extension}", language, extension,
            "refs/heads/main", "rev1", datetime.datetime(2024, 1, 1))


def make_catalog(spark, rows, texts):
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    store = spark.createDataFrame([(k, gzip.compress(v.encode())) for k, v in texts.items()],
                                  "blob_id string, payload binary")
    return catalog, store


def repo_tables(spark, files, contents, licenses):
    return scan_repo_tables(
        spark.createDataFrame(files, "id string, repo_name string, path string"),
        spark.createDataFrame(contents, "id string, content string, binary boolean, size bigint"),
        spark.createDataFrame(licenses, "repo_name string, license string"),
    )


def b64(text: str, charset: str = "latin-1") -> str:
    return base64.b64encode(text.encode(charset)).decode()


def test_gate_word_counts(spark):
    texts = {"fifty": "\n".join(["a b c d e"] * 50), "ten_pairs": "\n".join(["a b"] * 10),
             "wide": "\n".join([" ".join(["w"] * 10_000)] * 10)}
    df = spark.createDataFrame(list(texts.items()), "name string, content string")
    got = {r["name"]: r["num_tokens"] for r in size_gate(df).collect()}
    assert got == {"fifty": 250, "ten_pairs": 20, "wide": 100_000}


def test_one_cobol_catalog_file(spark):
    catalog, store = make_catalog(spark, [catalog_row("b1", "COBOL", ".cob"), catalog_row("b2", "COBOL", ".cob")],
                                  {"b1": WORDS})
    rows = ingest_catalog(catalog, store, ["COBOL"]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["extension"], r["license_type"], r["licenses"], r["num_tokens"], r["commit_date"], r["source"]) == (
        ".cob", "MIT", ["MIT"], 20, "2024-01-01T00:00:00", "stack"
    )


def test_one_jcl_repository_file(spark):
    text = "\n".join(["two words"] * 20)
    tables = repo_tables(
        spark,
        [("i1", "o/r", "payroll/monthly.jcl"), ("i2", "o/r", "one.jcl"), ("i3", "o/r", "bad.jcl"), ("i4", "n/l", "x.pli")],
        [("i1", b64(text), False, 10), ("i2", b64("one line"), False, 10), ("i3", "QUJD*REVG", False, 10),
         ("i4", b64("\x80\x81\x82\n" * 10), False, 10)],
        [("o/r", "MIT")],
    )
    rows = {r["file_path"]: r for r in ingest_repo_tables(tables).collect()}
    assert set(rows) == {"payroll/monthly.jcl", "x.pli"}
    r = rows["payroll/monthly.jcl"]
    assert (r["language"], r["extension"], r["license_type"], r["licenses"], r["num_tokens"]) == (
        "JCL", "jcl", "permissive", ["MIT"], 40
    )
    assert (r["revision_id"], r["commit_date"], r["branch"], r["source"]) == ("", "", "", "bigquery")
    latin = rows["x.pli"]
    assert latin["content"].startswith("\x80\x81\x82") and latin["license_type"] == "no_license"
    assert latin["licenses"] == []


def test_builds_of_zero_to_three_inputs(spark, scratch):
    langs = ["COBOL", "REXX", "RPGLE"]
    rows = [catalog_row(f"b{i}", lang, ext) for i, (lang, ext) in enumerate(zip(langs, [".cbl", ".rexx", ".rpgle"]))]
    catalog, store = make_catalog(spark, rows, {f"b{i}": WORDS for i in range(3)})
    tables = repo_tables(spark, [("i1", "o/r", "a.jcl")], [("i1", b64(WORDS), False, 10)], [])
    one = build_corpus(spark, os.path.join(scratch, "one"), catalog, store, None, ["COBOL"])
    assert one.corpus.count() == 1
    two = build_corpus(spark, os.path.join(scratch, "two"), catalog, store, tables, ["COBOL"])
    assert two.corpus.count() == 2
    three = build_corpus(spark, os.path.join(scratch, "three"), catalog, store, None, langs)
    assert three.corpus.count() == 3
    none = build_corpus(spark, os.path.join(scratch, "none"), catalog, store, None, [])
    assert none.corpus.count() == 0 and os.path.isdir(os.path.join(scratch, "none"))
