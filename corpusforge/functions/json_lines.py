"""Strict JSON-line checks.

Spark's JSON reader is lenient: it ignores text after the first value
(``{"a":1}x``) and accepts single-quoted names.  A JSONL line here must be
exactly one JSON object as Python's ``json`` module reads it, so that test is
a small Arrow-batched helper.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _keys_of(line: str | None) -> list[str] | None:
    if line is None:
        return None
    try:
        value = json.loads(line)
    except (ValueError, RecursionError):
        return None
    return list(value) if isinstance(value, dict) else None


def _fits(value: object, kind: T.DataType) -> bool:
    if value is None:
        return True
    if isinstance(kind, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, kind.elementType) for v in value)
    if isinstance(kind, T.IntegralType):
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    return isinstance(value, str) or not isinstance(kind, T.StringType)


# The first of the two counts where a file has both; it is the smaller one.
BAD_LINE, TYPE_CONFLICT = "bad_line", "type_conflict"


def line_fault(line: str | Column, schema: T.StructType) -> Column:
    """Why a line can't become a row of ``schema``: ``bad_line``, ``type_conflict`` or NULL for a good line.

    A bad line is not exactly one JSON object.  A conflict is a value of
    another type than its column, which Spark's reader would turn into text
    without a word.  Missing and unknown keys are no fault.  The column is
    computed once per row, however often it is used.
    """
    kinds = {f.name: f.dataType for f in schema.fields}

    def fault(text: str | None) -> str | None:
        try:
            row = json.loads(text or "")
        except (ValueError, RecursionError):
            return BAD_LINE
        if not isinstance(row, dict):
            return BAD_LINE
        return None if all(_fits(row.get(n), kind) for n, kind in kinds.items()) else TYPE_CONFLICT

    @pandas_udf(T.StringType())
    def faults(lines: pd.Series) -> pd.Series:
        return pd.Series([fault(text) for text in lines], dtype=object)

    return faults.asNondeterministic()(F.col(line) if isinstance(line, str) else line)


@pandas_udf(T.ArrayType(T.StringType()))
def _object_keys(lines: pd.Series) -> pd.Series:
    return pd.Series([_keys_of(v) for v in lines], dtype=object)


def json_object_keys_strict(line: str | Column) -> Column:
    """Top-level keys when the line is exactly one JSON object, else NULL."""
    return _object_keys(F.col(line) if isinstance(line, str) else line)
