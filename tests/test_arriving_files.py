"""Streams over arriving files: stopped anywhere and started again, they lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from conftest import data_dir, multiset

from corpusforge.plans.catalog_ingest import ingest_catalog
from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.sources import published
from corpusforge.sources.tables import read_blob_store, read_catalog
from corpusforge.streaming.catalog_stream import read_counts, read_ingest_output, start_catalog_counts, start_catalog_ingest
from corpusforge.streaming.lateness import read_late_rows, read_lateness, start_lateness_report
from corpusforge.streaming.publish_stream import read_faulty_files, start_publish_stream


def land(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(f"{path}.part", "w", encoding="utf-8") as out:
        out.writelines(f"{line}\n" for line in lines)
    os.rename(f"{path}.part", path)


def texts_of(df):
    return Counter(r.content for r in df.collect())


@pytest.mark.parametrize("stop_at", ["write", "first move", "second move"])
def test_publishing_stopped_anywhere_repeats_nothing(spark, scratch, monkeypatch, stop_at):
    source, target, aside, checkpoint = (os.path.join(scratch, n) for n in ("in", "dataset", "aside", "checkpoint"))
    spark.createDataFrame([("old",)], "content string").write.parquet(target)
    # Made-up upload files for the test.
    for i in range(4):
        land(source, f"day {i}/good{i}.jsonl", [json.dumps({"content": f"t{i}"})] * 2)
    land(source, "cut.jsonl", ['{"content": "lost"}', '{"content": '])
    land(source, "typed.jsonl", ['{"content": "lost"}', '{"branch": 1}'])
    land(source, "other.json", ['{"content": "ignored"}'])

    def run():
        start_publish_stream(spark, source, target, aside, checkpoint, max_files_per_trigger=100).awaitTermination()

    moves, rename = [], published.rename_path
    with monkeypatch.context() as stopping:
        def failing_rename(*args):
            moves.append(args)
            if len(moves) > (stop_at == "second move"):
                raise RuntimeError("stopped")
            rename(*args)

        if stop_at == "write":
            def failing_list(*args):
                raise RuntimeError("stopped")
            stopping.setattr(published, "path_exists", failing_list)
        else:
            stopping.setattr(published, "rename_path", failing_rename)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    want = Counter({"old": 1, **{f"t{i}": 2 for i in range(4)}})
    assert texts_of(published.read_published(spark, target)) == want
    land(source, "late.jsonl", ['{"content": "new"}'])
    run()
    run()
    assert texts_of(published.read_published(spark, target)) == want + Counter({"new": 1})
    faults = {os.path.basename(r.file_path): (r.fault, r.n_lines) for r in read_faulty_files(spark, aside).collect()}
    assert faults == {"cut.jsonl": ("bad_line", 2), "typed.jsonl": ("type_conflict", 2)}


def test_stream_creates_an_absent_dataset(spark, scratch):
    source = os.path.join(scratch, "in")
    land(source, "a.jsonl", ['{"content": "x"}'])
    paths = [os.path.join(scratch, n) for n in ("dataset", "aside", "checkpoint")]
    start_publish_stream(spark, source, *paths).awaitTermination()
    assert published.read_published(spark, paths[0]).columns == CORPUS_SCHEMA.fieldNames()
    assert texts_of(published.read_published(spark, paths[0])) == {"x": 1}


def test_rows_behind_earlier_deliveries_are_late(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    # Delivery and event, in days; the last one lies exactly at the limit.
    rows = [(0, -30.0), (0, 0.0), (7, -7.001), (7, 6.0), (7, -7.0), (14, -1.5), (14, 20.0), (14, 13.0), (14, -1.5), (21, 12.9), (21, 13.0)]
    table = [(i, day + dt.timedelta(landed), day + dt.timedelta(event)) for i, (landed, event) in enumerate(rows)]
    want, late = {}, set()
    for i, landed, event in table:
        earlier = [e for _, at, e in table if at < landed]
        is_late = bool(earlier) and event < max(earlier) - dt.timedelta(7)
        late |= {i} if is_late else set()
        want.setdefault(event.date(), [0, 0])[is_late] += 1
    schema = "arrival_no long, landed_at timestamp_ntz, visit_date timestamp_ntz"
    source, output, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "checkpoint"))
    for deliveries in ((0, 7), (14,), (21,)):
        df = spark.createDataFrame([r for r, (landed, _) in zip(table, rows) if landed in deliveries], schema)
        df.repartition(3).write.mode("append").parquet(source)
        start_lateness_report(spark, source, output, checkpoint, df.schema).awaitTermination()
    assert {r.visit_day: [r.n_counted, r.n_late] for r in read_lateness(spark, output).collect()} == want
    assert late and {r.arrival_no for r in read_late_rows(spark, output, df.schema).collect()} == late


def test_waiting_catalog_files_are_counted_together(spark, scratch):
    source, output, checkpoint = (os.path.join(scratch, n) for n in ("in", "counts", "checkpoint"))
    rows = spark.range(60).selectExpr("'REXX' language", "timestamp_ntz'2024-01-01 10:00:00' visit_date", "id length_bytes")
    for _ in range(2):
        rows.repartition(6).write.mode("append").parquet(source)
        start_catalog_counts(spark, source, output, checkpoint).awaitTermination()
    assert [tuple(r) for r in read_counts(spark, output).collect()] == [("REXX", dt.date(2024, 1, 1), 120, 3540)]
    assert len(os.listdir(output)) == 2


def test_waiting_catalog_files_are_ingested_with_one_pass_over_the_store(spark, scratch):
    source, output, checkpoint = (os.path.join(scratch, n) for n in ("in", "rows", "checkpoint"))
    catalog, blobs = read_catalog(spark, data_dir("sf0.001")), read_blob_store(spark, data_dir("sf0.001"))
    catalog.repartition(6).write.parquet(source)
    start_catalog_ingest(spark, source, blobs, output, checkpoint).awaitTermination()
    assert multiset(read_ingest_output(spark, output).collect()) == multiset(ingest_catalog(catalog, blobs).collect())
    assert os.listdir(output) == ["batch_id=0"]
