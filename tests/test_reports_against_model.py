"""Catalog projections, exports, reports and JSONL jobs against direct Python computations."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from conftest import data_dir, multiset
from corpusforge import jobs
from corpusforge.config import load_permissive_licenses
from corpusforge.schema import CORPUS_COLUMNS
import model

KEYS = load_permissive_licenses()
SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def corpora():
    return {name: model.corpus(data_dir(name), KEYS) for name in SETS}


@pytest.mark.parametrize("name", SETS)
def test_fetch_and_project(spark, name):
    root = data_dir(name)
    opened = model.opened_catalog(root)
    assert multiset(jobs.fetch_blobs(spark, root).collect()) == Counter(
        (r["blob_id"], raw) for r, _, raw, _ in opened
    )
    assert multiset(jobs.project_catalog(spark, root).collect()) == Counter(
        model.projected(r, text) for r, _, _, text in opened
    )
    want = Counter()
    for r, _, _, text in opened:
        reason, _, tokens = model.gate(text)
        if reason is None:
            p = model.projected(r, text)
            want[(p[0], p[4], p[5], p[6], p[7], p[2], p[1], p[3], "stack", tokens, p[9], p[10], p[8])] += 1
    assert multiset(jobs.normalize_catalog(spark, root).collect(), CORPUS_COLUMNS) == want


@pytest.mark.parametrize("name", SETS)
def test_encoding_failure_report(spark, name):
    root = data_dir(name)
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r, found, raw, text in model.opened_catalog(root):
        w = want[r["src_encoding"]]
        w[0] += 1
        w[1 if not found else 2 if raw is None else 3 if text is None else 4] += 1
    got = {r["src_encoding"]: list(r)[1:] for r in jobs.encoding_failure_report(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("name", SETS)
def test_export(spark, name):
    root = data_dir(name)
    rows = jobs.export_languages(spark, root).collect()
    want = Counter()
    for r, reason, text, tokens in model.catalog_outcomes(root, ("REXX",), test_extension=False):
        if reason is None:
            want[model.projected(r, text) + (tokens, "REXX")] += 1
    assert multiset(rows) == want
    report = {r["language"]: r.asDict() for r in jobs.export_report(spark, root).collect()}
    languages = {r["language"] for r in model.table(root, "file_catalog")}
    for lang in languages:
        outcomes = Counter(reason or "kept" for _, reason, _, _ in model.catalog_outcomes(root, (lang,), False))
        got = report[lang]
        assert got["n_rows"] == sum(outcomes.values())
        for k in ("unreadable", "empty", "line_count", "token_count", "kept"):
            assert got[k] == outcomes.get(k, 0), (lang, k)


@pytest.mark.parametrize("name", SETS)
def test_corpus_reports(spark, name, corpora):
    root = data_dir(name)
    rows = [dict(zip(CORPUS_COLUMNS, r)) for r in corpora[name]]
    mix = Counter()
    tokens = Counter()
    for r in rows:
        mix[(r["source"], r["license_type"])] += 1
        tokens[(r["source"], r["license_type"])] += r["num_tokens"]
    assert {(r[0], r[1]): (r[2], r[3]) for r in jobs.license_mix_by_source(spark, root).collect()} == {
        k: (mix[k], tokens[k]) for k in mix
    }
    hist = Counter((r["source"], r["num_tokens"].bit_length() - 1 if r["num_tokens"] > 0 else -1) for r in rows)
    assert {(r[0], r[1]): r[2] for r in jobs.token_length_histogram(spark, root).collect()} == dict(hist)
    stats = defaultdict(lambda: [0, 0, 0, set()])
    for r in rows:
        s = stats[(r["source"], r["language"])]
        s[0] += 1
        s[1] += r["num_tokens"]
        s[2] += len(r["content"].splitlines())
        s[3].add(r["repo_name"])
    got = {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in jobs.corpus_stats_by_language(spark, root).collect()}
    assert got == {k: (v[0], v[1], v[2], len(v[3])) for k, v in stats.items()}
    per_repo = defaultdict(lambda: [0, 0])
    for r in rows:
        per_repo[r["repo_name"]][0] += 1
        per_repo[r["repo_name"]][1] += r["num_tokens"]
    ranked = sorted(per_repo.items(), key=lambda kv: (-kv[1][1], kv[0]))[:20]
    want_top = [(i + 1, repo, v[0], v[1]) for i, (repo, v) in enumerate(ranked)]
    assert [tuple(r) for r in jobs.top_repos_by_tokens(spark, root).orderBy("rank").collect()] == want_top
    by_text = defaultdict(Counter)
    for r in rows:
        by_text[r["content"]][r["source"]] += 1
    shared = [c for c in by_text.values() if c["stack"] and c["bigquery"]]
    assert tuple(jobs.cross_source_overlap(spark, root).first()) == (
        len(shared), sum(c["stack"] for c in shared), sum(c["bigquery"] for c in shared)
    )
    for r in jobs.approx_token_quantiles(spark, root).collect():
        values = sorted(x["num_tokens"] for x in rows if x["source"] == r["source"])
        n = len(values)
        for q, got in zip((0.5, 0.9, 0.99), (r["p50"], r["p90"], r["p99"])):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name", SETS)
def test_commit_months(spark, name):
    root = data_dir(name)
    want = defaultdict(lambda: [0, 0])
    for r in model.catalog_rows(root):
        month = None if r[11] is None else r[11][:7]
        want[(r[3], month)][0] += 1
        want[(r[3], month)][1] += r[9]
    got = {(r[0], r[1]): [r[2], r[3]] for r in jobs.commit_month_counts(spark, root).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("name", SETS)
def test_approximate_distinct_counts(spark, name):
    root = data_dir(name)
    files = model.table(root, "repo_files")
    got = jobs.approx_distinct_blobs(spark, root).first()
    exact = len({f["id"] for f in files})
    assert abs(got["n_ids"] - exact) <= 0.05 * exact and got["n_rows"] == len(files)
    repos = defaultdict(set)
    for r in model.table(root, "file_catalog"):
        repos[r["language"]].add(r["repo_name"])
    for r in jobs.approx_distinct_repos(spark, root).collect():
        exact = len(repos[r["language"]])
        assert abs(r["n_repos"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("name", SETS)
def test_jsonl_jobs(spark, name):
    root = data_dir(name)
    lines = [l for l in model.table(root, "jsonl_uploads") if l["file_path"].endswith(".jsonl")]
    want = Counter()
    for l in lines:
        obj = json.loads(l["line"])
        want[tuple(tuple(v) if isinstance(v := obj.get(c), list) else v for c in CORPUS_COLUMNS)
             + (l["file_path"], l["line_no"])] += 1
    assert multiset(jobs.read_jsonl_uploads(spark, root).collect()) == want
    published = Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in CORPUS_COLUMNS))
        for r in model.table(root, "published_rows")
    )
    assert multiset(jobs.read_published(spark, root).collect()) == published
    assert multiset(jobs.write_corpus_jsonl(spark, root).collect()) == published
    assert multiset(jobs.write_jsonl_by_language(spark, root).collect()) == published


@pytest.mark.parametrize("name", SETS)
def test_catalog_license_agreement(spark, name):
    root = data_dir(name)
    want = Counter()
    for r in model.table(root, "file_catalog"):
        names = r["detected_licenses"] or []
        rule = "permissive" if any(model.license_label(n, KEYS) == "permissive" for n in names) else "no_license"
        want[(r["language"], r["license_type"], rule)] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.catalog_license_agreement(spark, root).collect()}
    assert got == dict(want)
