"""The Spark jobs give exactly the rows of the plain-Python statement of the rules."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import data_dir, multiset
from corpusforge import jobs
from corpusforge.config import load_permissive_licenses
from corpusforge.schema import CORPUS_COLUMNS
import model

TABLE_SETS = ["sf0.01", "odd"]
# The two ingests are also compared on the largest table set.
INGEST_SETS = TABLE_SETS + ["sf0.1"]


@pytest.mark.parametrize("name", INGEST_SETS)
def test_ingest_repo_tables(spark, name):
    root = data_dir(name)
    got = multiset(jobs.ingest_repo_tables(spark, root).collect(), CORPUS_COLUMNS)
    want = Counter(model.repo_rows(root, load_permissive_licenses()))
    assert got == want


@pytest.mark.parametrize("name", INGEST_SETS)
def test_ingest_catalog(spark, name):
    root = data_dir(name)
    got = multiset(jobs.ingest_catalog(spark, root).collect(), CORPUS_COLUMNS)
    want = Counter(model.catalog_rows(root))
    assert got == want


@pytest.mark.parametrize("name", TABLE_SETS)
def test_ingest_report_matches_outcomes(spark, name):
    root = data_dir(name)
    report = {r["requested_language"]: r for r in jobs.ingest_report(spark, root).collect() if r["source"] == "stack"}
    want = Counter((r["language"], reason or "kept") for r, reason, _, _ in model.catalog_outcomes(root))
    for (lang, reason), n in want.items():
        assert report[lang][reason] == n, (lang, reason)


@pytest.mark.parametrize("name", TABLE_SETS)
def test_decode_blob_content(spark, name):
    root = data_dir(name)
    got = multiset(jobs.decode_blob_content(spark, root).collect())
    store = {b["blob_id"]: b["payload"] for b in model.table(root, "blob_store")}
    want = Counter(
        (r["blob_id"], r["src_encoding"], model.decode(model.gunzip(store.get(r["blob_id"])), r["src_encoding"]))
        for r in model.table(root, "file_catalog")
    )
    assert got == want


@pytest.mark.parametrize("name", TABLE_SETS)
def test_size_gate_and_decoding(spark, name):
    root = data_dir(name)
    contents = [c for c in model.table(root, "repo_contents") if c["content"] is not None]
    decoded = {c["id"]: model.b64_text(c["content"]) for c in contents}
    got = {r["id"]: (r["text"], r["ok"]) for r in jobs.decode_base64_content(spark, root).collect()}
    assert got == {i: (t, t is not None) for i, t in decoded.items()}
    utf8 = {r["id"]: r["text"] for r in jobs.decode_repo_content_utf8(spark, root).collect()}
    assert utf8 == {c["id"]: model.b64_text(c["content"], "utf-8") for c in contents}
    gated = {r["id"]: (r["num_lines"], r["num_tokens"]) for r in jobs.size_gate(spark, root).collect()}
    want = {}
    for i, t in decoded.items():
        reason, lines, tokens = model.gate(t)
        if t is not None and reason is None:
            want[i] = (lines, tokens)
    assert gated == want
    lines = {r["id"]: r["num_lines"] for r in jobs.with_line_count(spark, root).collect()}
    assert lines == {i: len(t.splitlines()) for i, t in decoded.items() if t is not None}
    tokens = {r["id"]: r["num_tokens"] for r in jobs.with_token_count(spark, root).collect()}
    assert tokens == {i: len(t.split()) for i, t in decoded.items() if t is not None}


@pytest.mark.parametrize("name", TABLE_SETS)
def test_build_corpus_is_union_of_sources(spark, name):
    root = data_dir(name)
    got = multiset(jobs.build_corpus(spark, root).collect(), CORPUS_COLUMNS)
    want = Counter(model.catalog_rows(root)) + Counter(model.repo_rows(root, load_permissive_licenses()))
    assert got == want


@pytest.mark.parametrize("name", TABLE_SETS)
def test_export_report_sums(spark, name):
    root = data_dir(name)
    for r in jobs.export_report(spark, root).collect():
        assert r["unreadable"] + r["empty"] + r["line_count"] + r["token_count"] + r["kept"] == r["n_rows"]


@pytest.mark.parametrize("name", TABLE_SETS)
def test_repository_report_matches_outcomes(spark, name):
    root = data_dir(name)
    row = [r for r in jobs.ingest_report(spark, root).collect() if r["source"] == "bigquery"][0]
    want = Counter(reason or "kept" for reason in model.repo_outcomes(root))
    for k in ("kept", "bad_extension", "unreadable", "empty", "line_count", "token_count"):
        assert row[k] == want.get(k, 0), k


@pytest.mark.parametrize("name", TABLE_SETS)
def test_build_catalog_corpus_round_trip(spark, name):
    root = data_dir(name)
    got = multiset(jobs.build_catalog_corpus(spark, root).collect(), CORPUS_COLUMNS)
    assert got == Counter(model.catalog_rows(root))
    counts = {r["input"]: r["n_rows"] for r in jobs.corpus_counts(spark, root).collect()}
    want = Counter(r[3] for r in model.catalog_rows(root))
    for lang in ("COBOL", "REXX", "RPGLE"):
        assert counts[lang] == want.get(lang, 0)
    assert counts["repo_tables"] == len(model.repo_rows(root, load_permissive_licenses()))
