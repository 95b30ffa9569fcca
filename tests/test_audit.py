"""Audits of the corpus against plain restatements of their rules."""

from __future__ import annotations

from collections import Counter

import pytest

import model
from conftest import data_dir, multiset
from corpusforge import jobs
from corpusforge.config import Limits, load_permissive_licenses
from corpusforge.operators.gate import filter_line_count, filter_token_budget, with_line_count, with_token_count
from corpusforge.plans.audit import audit_published
from corpusforge.schema import CORPUS_SCHEMA

KEYS = load_permissive_licenses()


def broken_rules(r):
    reason, lines, tokens = model.gate(r["content"], lo=0, hi=10**9, max_tokens=10**9)
    bad = set()
    if lines is None or not 10 <= lines <= 10_000:
        bad.add("lines")
    if r["num_tokens"] is None or r["num_tokens"] > 128_000 or r["num_tokens"] != (tokens or 0):
        bad.add("tokens")
    if r["source"] not in ("stack", "bigquery"):
        bad.add("source")
    if r["source"] == "bigquery":
        path, licenses = r["file_path"], r["licenses"]
        ext = model.path_ext(path)
        bad |= {"extension"} if path is None or r["extension"] != ext else set()
        bad |= {"language"} if path is None or r["language"] != {**model.REPO_LANG, "asm": "HLASM"}.get(ext, "UNKNOWN") else set()
        label = None if licenses is None or len(licenses) > 1 else model.license_label(licenses[0] if licenses else None, KEYS)
        bad |= {"license"} if label is None or r["license_type"] != label else set()
        bad |= {"commit"} if (r["revision_id"], r["commit_date"], r["branch"]) != ("", "", "") else set()
    return tuple(sorted(bad))


def audited(rows):
    return Counter((r["repo_name"], r["file_path"], r["source"], b) for r in rows if (b := broken_rules(r)))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_audit_of_the_published_table(spark, name):
    root = data_dir(name)
    assert multiset(jobs.audit_published(spark, root).collect()) == audited(model.table(root, "published_rows"))


def test_every_rule_can_break(spark):
    good = dict(content="a b\n" * 10, repo_name="o/r", file_path="x/A.JCL", language="JCL", extension="jcl", license_type="permissive",
                licenses=["MIT"], host_url="h", source="bigquery", num_tokens=20, revision_id="", commit_date="", branch="")
    rows = [good] + [good | {c: None} for c in good] + [
        good | change for change in (
            {"content": "a b\n" * 9, "num_tokens": 18}, {"num_tokens": 19}, {"licenses": []}, {"licenses": [], "license_type": "no_license"},
            {"licenses": ["MIT", "MIT"]}, {"licenses": ["gpl"]}, {"branch": "main"}, {"file_path": "x.asm"}, {"source": "stack", "branch": None},
            {"content": "x\n" * 10_001, "num_tokens": 10_001}, {"content": "x " * 128_001, "num_tokens": 128_001})
    ]
    got = multiset(audit_published(spark.createDataFrame(rows, CORPUS_SCHEMA)).collect())
    assert got == audited(rows)
    assert {rule for *_, rules in got for rule in rules} == {"commit", "extension", "language", "license", "lines", "source", "tokens"}


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_labels_by_copy(spark, name):
    root = data_dir(name)
    labels, holders = {}, {}
    for r in model.table(root, "repo_licenses"):
        labels.setdefault(r["repo_name"], set()).add(model.license_label(r["license"], KEYS))
    files = model.table(root, "repo_files")
    for f in files:
        holders.setdefault(f["id"], set()).add(f["repo_name"])
    in_corpus = {(r[1], r[2]) for r in model.repo_rows(root, KEYS)}
    want = Counter()
    for blob_id, f in model.dedup(files).items():
        found = [labels.get(h, {"no_license"}) for h in holders[blob_id]]
        counts = [sum(label in x for x in found) for label in ("permissive", "no_license")]
        if (f["repo_name"], f["path"]) in in_corpus and all(counts):
            want[blob_id, f["repo_name"], f["path"], len(found), *counts] += 1
    assert want and multiset(jobs.license_by_copy(spark, root).collect()) == want


def test_limits_of_lines_and_tokens_are_inclusive(spark):
    limits = Limits()
    texts = ["x\n" * n for n in (9, 10, 10_000, 10_001)] + ["x " * n for n in (0, 127_999, 128_000, 128_001)]
    df = with_token_count(with_line_count(spark.createDataFrame([(t,) for t in texts], "content string")))
    lines = [r.num_lines for r in filter_line_count(df, "num_lines", limits.min_lines, limits.max_lines).collect()]
    tokens = [r.num_tokens for r in filter_token_budget(df, "num_tokens", limits.max_tokens).collect()]
    assert sorted(lines) == [10, 10_000]
    assert sorted(tokens) == [0, 9, 10, 10_000, 10_001, 127_999, 128_000]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_filter_jobs_keep_texts_within_the_limits(spark, name):
    root = data_dir(name)
    texts = [(c["id"], t) for c in model.table(root, "repo_contents") if (t := model.b64_text(c["content"])) is not None]
    assert multiset(jobs.filter_line_count(spark, root).collect()) == Counter((i, n) for i, t in texts if 10 <= (n := len(t.splitlines())) <= 10_000)
    assert multiset(jobs.filter_token_budget(spark, root).collect()) == Counter((i, n) for i, t in texts if (n := len(t.split())) <= 128_000)
