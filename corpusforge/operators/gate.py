"""The shared size gate: non-empty text, a line range and a token ceiling.

Files are never truncated or split; a file over a limit is dropped whole.
Cheap tests run first: the token count is only computed for texts whose line
count passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.config import Limits
from corpusforge.functions.text import line_count, whitespace_token_count


def with_line_count(df: DataFrame, text_col: str = "content", out_col: str = "num_lines") -> DataFrame:
    """Add the number of lines of ``text_col``, counted as Python's ``splitlines``."""
    return df.withColumn(out_col, line_count(text_col))


def with_token_count(df: DataFrame, text_col: str = "content", out_col: str = "num_tokens") -> DataFrame:
    """Add the number of tokens of ``text_col``, which white space separates."""
    return df.withColumn(out_col, whitespace_token_count(text_col))


def drop_missing_content(df: DataFrame, text_col: str = "content") -> DataFrame:
    """Drop rows whose text is NULL or empty; blank text is kept."""
    c = F.col(text_col)
    return df.where(c.isNotNull() & (c != ""))


def filter_line_count(df: DataFrame, lines_col: str = "num_lines", lo: int = 10, hi: int = 10_000) -> DataFrame:
    """Keep rows whose line count lies in ``[lo, hi]``."""
    return df.where(F.col(lines_col).between(lo, hi))


def filter_token_budget(df: DataFrame, tokens_col: str = "num_tokens", hi: int = 128_000) -> DataFrame:
    """Drop rows with more than ``hi`` tokens; zero tokens pass."""
    return df.where(F.col(tokens_col) <= hi)


def with_gate(
    df: DataFrame,
    text_col: str = "content",
    limits: Limits = Limits(),
    reason_col: str = "reject_reason",
) -> DataFrame:
    """Add ``num_lines``, ``num_tokens`` and the first failing test of the gate.

    ``reason_col`` is ``unreadable`` (NULL text), ``empty``, ``line_count``,
    ``token_count``, or NULL for a text that passes.  ``num_tokens`` is only
    computed for texts inside the line range.
    """
    t = F.col(text_col)
    present = t.isNotNull() & (t != "")
    df = df.withColumn("num_lines", F.when(present, line_count(t)))
    lines_ok = F.col("num_lines").between(limits.min_lines, limits.max_lines)
    df = df.withColumn("num_tokens", F.when(lines_ok, whitespace_token_count(t)))
    reason = (
        F.when(t.isNull(), F.lit("unreadable"))
        .when(t == "", F.lit("empty"))
        .when(~F.coalesce(lines_ok, F.lit(False)), F.lit("line_count"))
        .when(F.col("num_tokens") > limits.max_tokens, F.lit("token_count"))
    )
    return df.withColumn(reason_col, evaluated_once(reason))


def evaluated_once(value: Column) -> Column:
    """Keep a filter on ``value`` from being copied below the projection that computes it.

    The optimizer pushes a filter through a projection by pasting the
    projected expressions into it.  For the gate that would paste the decode
    and both regular-expression counts into the filter (or a join condition)
    once per reference.  A projection that holds a nondeterministic value is
    never crossed, so tying the value to the partition id -- which is always
    at least zero -- keeps the gate computed once per row.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), value)


def size_gate(df: DataFrame, text_col: str = "content", limits: Limits = Limits()) -> DataFrame:
    """Keep rows that pass the gate, with ``num_lines`` and ``num_tokens`` added."""
    return with_gate(df, text_col, limits, "_gate_reason").where(F.col("_gate_reason").isNull()).drop(
        "_gate_reason"
    )
