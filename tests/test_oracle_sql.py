"""Each job with an expected-result statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from corpusforge import jobs
from corpusforge.oracle import oracle_queries

TABLES = ("repo_files", "repo_contents", "repo_licenses", "file_catalog", "blob_store", "jsonl_uploads",
          "published_rows")
ORACLES = oracle_queries()


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck_rows(root: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return Counter(tuple(_norm(dict(zip(names, r))[c]) for c in columns) for r in rel.fetchall())


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_expected_sql(spark, name, table_set):
    root = data_dir(table_set)
    df = getattr(jobs, name)(spark, root)
    got = Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    assert got == duck_rows(root, ORACLES[name], df.columns)
