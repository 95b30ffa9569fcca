"""Whole outputs in folders of their own, of which an empty file marks the complete ones.

Below a location, every write makes a folder ``version-<number>-<id>``.  When
that is complete, an empty file ``_complete-<number>-<id>`` is created beside it.
That is one step on any store, and nothing is renamed or overwritten: readers
find the earlier version until then, and the new one from then on.  Who has
opened an earlier version can go on reading it; replaced and unfinished
versions are the owner's to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from corpusforge.session import create_mark, list_names

VERSION, _MARK = "version-", "_complete-"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of all complete versions below ``path``, oldest first."""
    marks = [n.removeprefix(_MARK) for n in list_names(spark, path) if n.startswith(_MARK)]
    return [f"{path.rstrip('/')}/{VERSION}{m}" for m in marks]


def write_version(spark: SparkSession, path: str, write: Callable[[str], None], check: Callable[[], None] | None = None) -> str:
    """Let ``write`` fill a new folder below ``path`` and mark it complete unless ``check`` raises; returns the folder."""
    path = path.rstrip("/")
    numbers = [int(n.split("-")[1]) for n in list_names(spark, path) if n.startswith((VERSION, _MARK))]
    version = f"{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
    write(f"{path}/{VERSION}{version}")
    if check:
        check()
    create_mark(spark, f"{path}/{_MARK}{version}")
    return f"{path}/{VERSION}{version}"
