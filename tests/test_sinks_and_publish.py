"""JSONL sinks, the per-language export, publishing and repository families."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from conftest import data_dir, multiset
from corpusforge import jobs
from corpusforge.operators.components import repo_blob_components
from corpusforge.plans.build import build_corpus
from corpusforge.plans.export import export_languages
from corpusforge.plans.publish import publish_corpus
from corpusforge.schema import CORPUS_COLUMNS, CORPUS_SCHEMA
from corpusforge.sources.jsonl import current_output, read_corpus_jsonl, write_jsonl, write_jsonl_partitioned, read_jsonl_partitioned
from corpusforge.sources.published import read_published
from corpusforge.sources.tables import read_blob_store, read_catalog, read_repo_tables


def corpus_row(**kw):
    base = dict(content="x", repo_name="o/r", file_path="a.jcl", language="JCL", extension="jcl",
                license_type="permissive", licenses=["MIT"], host_url="https://github.com", source="bigquery",
                num_tokens=1, revision_id="", commit_date="", branch="")
    base.update(kw)
    return tuple(base[c] for c in CORPUS_COLUMNS)


def test_jsonl_round_trip_keeps_nulls_and_text(spark, scratch):
    rows = [
        corpus_row(),
        corpus_row(content="é x\r\n\x00\U0001F600", licenses=[], commit_date=None, source=None),
        corpus_row(content="", num_tokens=None, licenses=None),
    ]
    df = spark.createDataFrame(rows, CORPUS_SCHEMA)
    write_jsonl(df, scratch)
    version = current_output(spark, scratch)
    text = "".join(open(os.path.join(version, f), encoding="utf-8").read()
                   for f in os.listdir(version) if f.startswith("part-"))
    assert '"commit_date":null' in text
    assert multiset(read_corpus_jsonl(spark, scratch).collect()) == multiset(rows)
    write_jsonl(df.limit(0), scratch)
    assert read_corpus_jsonl(spark, scratch).count() == 0


def test_partitioned_write_replaces_only_written_values(spark, scratch):
    first = spark.createDataFrame([corpus_row(language="COBOL"), corpus_row(language="REXX")], CORPUS_SCHEMA)
    write_jsonl_partitioned(first, scratch, "language")
    second = spark.createDataFrame([corpus_row(language="COBOL", content="new")], CORPUS_SCHEMA)
    counts = write_jsonl_partitioned(second, scratch, "language", ["COBOL", "RPGLE"])
    assert counts == {"COBOL": 1, "RPGLE": 0}
    back = read_jsonl_partitioned(spark, scratch, CORPUS_SCHEMA, "language")
    got = Counter((r["language"], r["content"]) for r in back.collect())
    assert got == Counter({("COBOL", "new"): 1, ("REXX", "x"): 1})
    assert os.path.isdir(os.path.join(scratch, "language=RPGLE"))


def test_export_languages_leaves_empty_output(spark, scratch):
    root = data_dir("sf0.01")
    catalog, blobs = read_catalog(spark, root), read_blob_store(spark, root)
    result = export_languages(spark, catalog, blobs, scratch, ["REXX", "NoSuchLanguage"])
    assert result.counts["NoSuchLanguage"] == 0
    assert os.path.isdir(os.path.join(scratch, "requested_language=NoSuchLanguage"))
    report = {r["language"]: r for r in jobs.export_report(spark, root).collect()}
    assert result.counts["REXX"] == report["REXX"]["kept"] == result.rows.count()


def test_build_counts_and_report(spark, scratch):
    root = data_dir("sf0.01")
    result = build_corpus(spark, scratch, read_catalog(spark, root), read_blob_store(spark, root),
                          read_repo_tables(spark, root))
    counts = {r["input"]: r["n_rows"] for r in result.counts.collect()}
    total = result.corpus.count()
    assert counts[None] == total == sum(v for k, v in counts.items() if k is not None)
    report = {(r["source"], r["requested_language"]): r["kept"] for r in result.report.collect()}
    assert report[("bigquery", None)] == counts["repo_tables"]
    for lang in ("COBOL", "REXX", "RPGLE"):
        assert report[("stack", lang)] == counts[lang]
    direct = {(r["source"], r["requested_language"]): r["kept"] for r in jobs.ingest_report(spark, root).collect()}
    assert direct == report


def test_build_with_nothing_requested_is_empty_but_present(spark, scratch):
    root = data_dir("sf0.001")
    result = build_corpus(spark, scratch, read_catalog(spark, root), read_blob_store(spark, root), None, [])
    assert result.corpus.count() == 0
    assert os.path.isdir(scratch)
    assert [tuple(r) for r in result.counts.collect()] == [(None, 0)]


def test_language_requested_twice_contributes_twice(spark, scratch):
    root = data_dir("sf0.01")
    once = build_corpus(spark, scratch + "-a", read_catalog(spark, root), read_blob_store(spark, root), None, ["REXX"])
    twice = build_corpus(spark, scratch + "-b", read_catalog(spark, root), read_blob_store(spark, root), None,
                         ["REXX", "REXX"])
    assert twice.corpus.count() == 2 * once.corpus.count()


def _write_jsonl_file(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def test_publish_checks_and_appends(spark, scratch):
    # Made-up upload files for the test.
    good = os.path.join(scratch, "in", "a.jsonl")
    other = os.path.join(scratch, "in", "b.jsonl")
    wrong = os.path.join(scratch, "in", "c.txt")
    _write_jsonl_file(good, [dict(zip(CORPUS_COLUMNS, corpus_row()))])
    _write_jsonl_file(other, [{"content": "y", "num_tokens": 3, "unknown_key": 1}])
    _write_jsonl_file(wrong, [{"content": "z"}])
    target = os.path.join(scratch, "dataset")
    with pytest.raises(FileNotFoundError):
        publish_corpus(spark, [good, os.path.join(scratch, "missing.jsonl")], target)
    with pytest.raises(ValueError):
        publish_corpus(spark, [good, wrong], target)
    assert read_published(spark, target) is None
    first = publish_corpus(spark, [good, other], target)
    assert first.count() == 2
    second = publish_corpus(spark, [good, other], target)
    assert second.count() == 4
    row = [r for r in second.collect() if r["content"] == "y"][0]
    assert row["source"] is None and row["num_tokens"] == 3


def test_publish_rejects_conflicting_types(spark, scratch):
    target = os.path.join(scratch, "dataset")
    spark.createDataFrame([("x", "12")], "content string, num_tokens string").write.parquet(target)
    path = os.path.join(scratch, "in", "a.jsonl")
    _write_jsonl_file(path, [{"content": "y", "num_tokens": 3}])
    with pytest.raises(TypeError):
        publish_corpus(spark, [path], target)
    assert spark.read.parquet(target).count() == 1


def test_repo_families_match_union_find(spark):
    root = data_dir("odd")
    got = {r["repo_name"]: (r["family"], r["family_size"]) for r in jobs.repo_blob_components(spark, root).collect()}
    import pyarrow.parquet as pq

    files = pq.read_table(f"{root}/repo_files.parquet", columns=["repo_name", "id"]).to_pylist()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_repo = {}
    for f in files:
        find(f["repo_name"])
        if f["id"] in first_repo:
            a, b = find(first_repo[f["id"]]), find(f["repo_name"])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_repo[f["id"]] = f["repo_name"]
    groups = {}
    for repo in parent:
        groups.setdefault(find(repo), []).append(repo)
    want = {}
    for members in groups.values():
        for m in members:
            want[m] = (min(members), len(members))
    assert got == want


def test_small_components(spark):
    rows = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "3"), ("e", "4"), ("e", "4")]
    files = spark.createDataFrame(rows, "repo_name string, id string")
    got = {r["repo_name"]: (r["family"], r["family_size"]) for r in repo_blob_components(files).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}


def test_upload_summary_uses_strict_json_objects(spark):
    from corpusforge.plans.reports import upload_file_summary

    # Made-up upload lines for the test, valid and broken.
    lines = ['{"source": "stack", "content": "x"}', '{"a":1}x', "{'a':1}", '{"a":1} {"b":2}', "[1]",
             '{"source": null}', '{"a": NaN}', '{"content": "cut']
    df = spark.createDataFrame([("u/a.jsonl", i + 1, l) for i, l in enumerate(lines)],
                               "file_path string, line_no bigint, line string")
    row = upload_file_summary(df).first()
    assert (row["n_lines"], row["accepted"], row["bad_lines"], row["no_source"]) == (8, True, 5, 1)


def test_read_rejects_trailing_content(spark, scratch):
    path = os.path.join(scratch, "in", "a.jsonl")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up upload file for the test: the second line has text after its object.
        fh.write('{"content": "x"}\n{"content": "y"} trailing\n')
    with pytest.raises(ValueError):
        publish_corpus(spark, [path], os.path.join(scratch, "dataset"))
    assert read_published(spark, os.path.join(scratch, "dataset")) is None


def test_unreadable_threshold(spark, scratch):
    from corpusforge.config import CorpusConfig
    from corpusforge.plans.build import UnreadableCatalogError

    root = data_dir("sf0.01")
    catalog, blobs = read_catalog(spark, root), read_blob_store(spark, root)
    empty_store = blobs.limit(0)
    with pytest.raises(UnreadableCatalogError):
        build_corpus(spark, scratch, catalog, empty_store, None, None, CorpusConfig(max_unreadable_fraction=0.5))
    result = build_corpus(spark, scratch, catalog, blobs, None, None, CorpusConfig(max_unreadable_fraction=0.5))
    assert result.corpus.count() > 0


def test_catalog_by_language_folders(spark, scratch):
    from corpusforge.operators.catalog import scan_catalog
    from corpusforge.sources.tables import read_catalog_by_language, read_table

    root = data_dir("sf0.01")
    table = read_table(spark, root, "file_catalog")
    for lang in ("COBOL", "REXX"):
        table.where(table.language == lang).write.parquet(os.path.join(scratch, lang))
    got = read_catalog_by_language(spark, scratch, ["COBOL", "REXX", "REXX", "RPGLE"])
    want = scan_catalog(read_catalog(spark, root), ["COBOL", "REXX", "REXX"])
    assert multiset(got.collect()) == multiset(want.collect())
    assert read_catalog_by_language(spark, scratch, ["Fortran"]).count() == 0


def test_build_from_language_folders(spark, scratch):
    from corpusforge.sources.tables import read_catalog_by_language, read_table

    root = data_dir("sf0.01")
    table = read_table(spark, root, "file_catalog")
    for lang in ("COBOL", "REXX", "RPGLE"):
        table.where(table.language == lang).write.parquet(os.path.join(scratch, "catalog", lang))
    folders = read_catalog_by_language(spark, os.path.join(scratch, "catalog"), ["COBOL", "REXX", "RPGLE"])
    from_folders = build_corpus(spark, os.path.join(scratch, "a"), folders, read_blob_store(spark, root))
    from_table = build_corpus(spark, os.path.join(scratch, "b"), read_catalog(spark, root), read_blob_store(spark, root))
    assert multiset(from_folders.corpus.collect()) == multiset(from_table.corpus.collect())


def test_empty_and_missing_languages_stay_apart(spark, scratch):
    languages = [None, "", "_", "__", "a_", "_\n"]
    write_jsonl_partitioned(spark.createDataFrame([corpus_row(language=x) for x in languages], CORPUS_SCHEMA), scratch, "language")
    write_jsonl_partitioned(spark.createDataFrame([corpus_row(language="", content="new")], CORPUS_SCHEMA), scratch, "language", ["", "_"])
    back = read_jsonl_partitioned(spark, scratch, CORPUS_SCHEMA, "language")
    assert {(r.language, r.content) for r in back.collect()} == {("", "new"), (None, "x"), ("__", "x"), ("a_", "x"), ("_\n", "x")}


def test_partition_names_match_spark_escaping(spark, scratch):
    rows = spark.createDataFrame([corpus_row(language="PL/I"), corpus_row(language="a=b#c")], CORPUS_SCHEMA)
    write_jsonl_partitioned(rows, scratch, "language")
    written = set(os.listdir(scratch))
    from corpusforge.sources.jsonl import partition_dir

    assert {partition_dir("language", "PL/I"), partition_dir("language", "a=b#c")} <= written
    # An empty write for PL/I replaces that language's output and leaves the other alone.
    write_jsonl_partitioned(rows.limit(0), scratch, "language", ["PL/I"])
    back = read_jsonl_partitioned(spark, scratch, CORPUS_SCHEMA, "language")
    assert [r["language"] for r in back.collect()] == ["a=b#c"]


def test_published_repeats_are_exact(spark):
    from corpusforge.plans.reports import published_repeats

    rows = [
        corpus_row(repo_name=None, file_path="a"),
        corpus_row(repo_name="a", file_path=None),
        corpus_row(content="twice"),
        corpus_row(content="twice"),
        corpus_row(licenses=["MIT", "BSD"]),
        corpus_row(licenses=["BSD", "MIT"]),
    ]
    got = [tuple(r) for r in published_repeats(spark.createDataFrame(rows, CORPUS_SCHEMA)).collect()]
    assert got == [("o/r", "a.jcl", "bigquery", 1, 2)]


def test_failed_write_or_check_keeps_the_earlier_corpus(spark, scratch):
    from pyspark.sql import functions as F

    from corpusforge.config import CorpusConfig
    from corpusforge.plans.build import UnreadableCatalogError

    out = os.path.join(scratch, "corpus")
    earlier = spark.createDataFrame([corpus_row()], CORPUS_SCHEMA)
    write_jsonl(earlier, out)
    failing = earlier.withColumn("content", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_jsonl(failing, out)
    root = data_dir("sf0.01")
    with pytest.raises(UnreadableCatalogError):
        build_corpus(spark, out, read_catalog(spark, root), read_blob_store(spark, root).limit(0),
                     cfg=CorpusConfig(max_unreadable_fraction=0.5))
    assert read_corpus_jsonl(spark, out).count() == 1


def test_build_from_repository_tables_alone(spark, scratch):
    result = build_corpus(spark, os.path.join(scratch, "corpus"), repo_tables=read_repo_tables(spark, data_dir("sf0.001")))
    assert {r["source"] for r in result.report.collect()} == {"bigquery"}


@pytest.mark.parametrize("row", [{"repo_name": 123}, {"branch": {"x": 1}}, {"num_tokens": "abc"}, {"licenses": [1]}])
def test_publish_refuses_values_of_other_types(spark, scratch, row):
    # Made-up upload files for the test.
    bad, good = (os.path.join(scratch, "in", name) for name in ("bad.jsonl", "good.jsonl"))
    _write_jsonl_file(bad, [{"content": "x"}, row])
    _write_jsonl_file(good, [{"content": "x", "licenses": None}])
    target = os.path.join(scratch, "dataset")
    os.makedirs(target)  # as a failed first append leaves it
    with pytest.raises(TypeError):
        publish_corpus(spark, [bad], target)
    assert publish_corpus(spark, [good], target).count() == 1


def test_publish_refuses_blank_lines(spark, scratch):
    path = os.path.join(scratch, "in", "a.jsonl")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"content": "x"}\n\n{"content": "y"}\n')  # made up for the test
    with pytest.raises(ValueError):
        publish_corpus(spark, [path], os.path.join(scratch, "dataset"))
