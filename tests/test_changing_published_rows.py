"""Rows leave the published dataset as a whole or not at all."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from conftest import multiset
from corpusforge.plans.compare import compare_corpora
from corpusforge.plans.publish import publish_corpus, remove_equal_rows, replace_source, withdraw_files
from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.sources import published

NAMES = CORPUS_SCHEMA.fieldNames()


def row(content, **values):
    return {**dict.fromkeys(NAMES), "content": content, **values}


def corpus(spark, *rows):
    return spark.createDataFrame([tuple(r[n] for n in NAMES) for r in rows], CORPUS_SCHEMA)


def write_file(spark, path, *lines):
    """One upload file made up for the test."""
    from corpusforge.sources.objects import open_store

    store, name = open_store(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    with store.open_output_stream(name) as out:
        out.write("".join(x if isinstance(x, str) else json.dumps(x) + "\n" for x in lines).encode())
    return path


def contents(df):
    return Counter(r.content for r in df.collect())


def test_each_line_removes_one_equal_row(spark, scratch):
    a, b, null = row("a", licenses=["x", None]), row("a", licenses=[None, "x"]), row(None)
    target = f"{scratch}/published"
    published.write_published(corpus(spark, a, a, a, b, null, row("")), target)
    before = multiset(published.read_published(spark, target).collect())
    path = write_file(spark, f"{scratch}/in/f.jsonl", a, a, null, null, row("other"))
    after = multiset(withdraw_files(spark, [path], target).collect())
    assert after == multiset(corpus(spark, a, b, row("")).collect())
    # The dataset goes on growing where it now lies.
    again = write_file(spark, f"{scratch}/in/g.jsonl", a, a, null)
    assert multiset(publish_corpus(spark, [again], target).collect()) == before


def test_faulty_files_change_nothing(spark, scratch):
    target = f"{scratch}/published"
    published.write_published(corpus(spark, row("a")), target)
    good, bad = write_file(spark, f"{scratch}/in/a.jsonl", row("a")), write_file(spark, f"{scratch}/in/b.jsonl", "{broken\n")
    for paths, error in (([good, bad], ValueError), ([good, f"{scratch}/in/none.jsonl"], FileNotFoundError)):
        with pytest.raises(error):
            withdraw_files(spark, paths, target)
        assert contents(published.read_published(spark, target)) == {"a": 1}
    assert withdraw_files(spark, [good], f"{scratch}/nothing").count() == 0


def test_very_many_equal_rows(spark):
    many = spark.range(5003).selectExpr("'x' AS content", "1 AS extra")
    gone = spark.createDataFrame([("x", 1)] * 3 + [("y", 1)], "content string, extra int")
    assert contents(remove_equal_rows(many, gone)) == {"x": 5000}
    assert contents(remove_equal_rows(many, gone.drop("extra"))) == {"x": 5003}


def test_replacing_a_source(spark, scratch):
    target = f"{scratch}/published"
    published.write_published(corpus(spark, row("old", source="s"), row("stays"), row("stays", source="S"), row("stays", source="S")), target)
    new = corpus(spark, row("", source="s"), row("new", source="s"))
    for _ in range(2):
        assert contents(replace_source(spark, target, "s", new)) == {"": 1, "new": 1, "stays": 3}
    assert contents(replace_source(spark, target, "s", new.where("false"))) == {"stays": 3}


def test_failed_or_outrun_changes_leave_the_dataset(spark, scratch):
    target = f"{scratch}/published"
    published.write_published(corpus(spark, row("a")), target)
    with pytest.raises(Exception, match="stop here"):
        published.rewrite_published(spark, target, lambda rows: rows.selectExpr("raise_error('stop here') AS content"))
    assert contents(published.read_published(spark, target)) == {"a": 1}

    def publish_meanwhile(rows):
        published.write_published(corpus(spark, row("b")), target)
        return rows.where("false")

    with pytest.raises(RuntimeError, match="rows were published"):
        published.rewrite_published(spark, target, publish_meanwhile)
    assert contents(published.read_published(spark, target)) == {"a": 1, "b": 1}


def test_named_appends_follow_a_rewrite(spark, scratch):
    target = f"{scratch}/published"
    published.append_once(corpus(spark, row("a")), target, "first")
    published.rewrite_published(spark, target, lambda rows: rows)
    for name in ("first", "second", "second"):
        published.append_once(corpus(spark, row("b")), target, name)
    assert contents(published.read_published(spark, target)) == {"a": 1, "b": 1}


def test_comparing_corpora(spark):
    same, twice, moved = row("same", licenses=["x"]), row("twice"), row("moved", repo_name="o/a")
    before = corpus(spark, same, twice, moved, row(None), row("lost"), row("lost"))
    after = corpus(spark, same, twice, twice, {**moved, "repo_name": "o/b"}, row(None), row(""))
    want = {("twice", "changed", 1, 2), ("moved", "changed", 1, 1), ("lost", "lost", 2, 0), ("", "added", 0, 1)}
    assert {tuple(r) for r in compare_corpora(before, after).collect()} == want
    swapped = {"added": "lost", "lost": "added"}
    assert {tuple(r) for r in compare_corpora(after, before).collect()} == {(t, swapped.get(c, c), m, n) for t, c, n, m in want}
    assert compare_corpora(before, before).count() == 0
