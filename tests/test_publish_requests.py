"""Requests to publish several files together: all of a request's rows are appended, or none."""

from __future__ import annotations

import json

from conftest import data_dir
from corpusforge.plans.publish import publish_requests
from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.sources.tables import read_table

KEYS = set(CORPUS_SCHEMA.fieldNames())


def fault_of(line):
    try:
        row = json.loads(line)
    except ValueError:
        return "bad_line"
    if not isinstance(row, dict):
        return "bad_line"
    for key in KEYS & {*row}:
        value = row[key]
        if key == "num_tokens":
            fits = type(value) is int
        elif key == "licenses":
            fits = isinstance(value, list) and all(x is None or isinstance(x, str) for x in value)
        else:
            fits = isinstance(value, str)
        if value is not None and not fits:
            return "type_conflict"
    return None


def judge(paths, files):
    for p in paths or [None]:
        if p not in files:
            return "missing_path", 0
        if not p.endswith(".jsonl"):
            return "bad_suffix", 0
    faults = {fault_of(line) for p in paths for line in files[p]} - {None}
    return (min(faults), 0) if faults else ("published", sum(len(files[p]) for p in paths))


def check(spark, requests, lines, target):
    files = {}
    for r in lines.collect():
        files.setdefault(r.file_path, []).append(r.line)
    before = spark.read.schema(CORPUS_SCHEMA).parquet(target).count()
    got = {r.request_id: (r.outcome, r.n_rows) for r in publish_requests(requests, lines, target).collect()}
    assert got == {r.request_id: judge(r.file_paths, files) for r in requests.collect()}
    assert spark.read.parquet(target).count() == before + sum(n for _, n in got.values())
    return {outcome for outcome, _ in got.values()}


def test_requests_of_the_tables(spark, scratch):
    for name in ("sf0.01", "sf0.1"):
        root, target = data_dir(name), f"{scratch}-{name}"
        read_table(spark, root, "published_rows").write.parquet(target)
        lines = read_table(spark, root, "jsonl_uploads").unionByName(read_table(spark, root, "manual_uploads"))
        outcomes = check(spark, read_table(spark, root, "publish_requests"), lines, target)
    assert outcomes == {"missing_path", "bad_suffix", "bad_line", "type_conflict", "published"}


def test_first_path_decides_and_repeated_files_count_twice(spark, scratch):
    # Made-up upload files for the test.
    files = {
        "a.jsonl": ['{"content": "é\\n", "licenses": ["MIT", null]}', "{}"], "b.JSONL": ["{}"], "none.jsonl": ["null"],
        "both.jsonl": ['{"num_tokens": "1"}', "{"], "whole.jsonl": ['{"num_tokens": 1.0}'], "huge.jsonl": ['{"num_tokens": 1e3}'],
        "flag.jsonl": ['{"num_tokens": true}'], "blank.jsonl": ["{}", " "], "other.jsonl": ['{"note": 1, "num_tokens": -0}'],
    }
    lines = spark.createDataFrame([(f, x) for f, own in files.items() for x in own], "file_path string, line string")
    asked = [["a.jsonl", "a.jsonl"], ["b.JSONL", "no.jsonl"], ["no.jsonl", "b.JSONL"], [], None, ["a.jsonl", None],
             *([f] for f in files), ["both.jsonl", "a.jsonl", "b.JSONL"]]
    requests = spark.createDataFrame(list(enumerate(asked)), "request_id long, file_paths array<string>")
    spark.createDataFrame([], CORPUS_SCHEMA).write.parquet(scratch)
    check(spark, requests, lines, scratch)
    texts = [r.content for r in spark.read.parquet(scratch).collect()]
    assert texts.count("é\n") == 3
