"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from collections import Counter

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    """Folder of one table set (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, name)


@pytest.fixture(scope="session")
def spark():
    from corpusforge.session import build_session

    scratch = tempfile.mkdtemp(prefix="corpusforge-tests-")
    session = build_session(
        master="local[8]",
        extra={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.checkpoint.dir": scratch,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(spark):
    from corpusforge.session import work_path

    return work_path(spark, "test")


def multiset(rows, columns=None):
    """Rows as a Counter of hashable tuples (lists become tuples)."""
    out = Counter()
    for r in rows:
        vals = r if columns is None else [r[c] for c in columns]
        out[tuple(tuple(v) if isinstance(v, list) else v for v in vals)] += 1
    return out
