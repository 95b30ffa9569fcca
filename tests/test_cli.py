"""The command line runs the build, the export and publishing end to end."""

from __future__ import annotations

import json
import os

from conftest import data_dir
from corpusforge.__main__ import main


def test_build_export_publish(spark, scratch, capsys):
    tables = data_dir("sf0.001")
    assert main(["build", "--tables", tables, "--output", os.path.join(scratch, "corpus.jsonl")]) == 0
    lines = [json.loads(l) for l in capsys.readouterr().out.splitlines()]
    total = [l["n_rows"] for l in lines if "input" in l and l["input"] is None][0]
    assert total > 0 and any(l.get("source") == "bigquery" for l in lines)

    assert main(["export", "--tables", tables, "--output", os.path.join(scratch, "export"), "--languages", "REXX"]) == 0
    exported = [json.loads(l) for l in capsys.readouterr().out.splitlines()]
    assert exported[0]["language"] == "REXX" and exported[0]["n_rows"] >= 0

    target = os.path.join(scratch, "dataset")
    assert main(["publish", "--target", target, os.path.join(scratch, "corpus.jsonl")]) == 0
    published = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert published["n_rows"] == total
