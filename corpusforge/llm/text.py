"""Column expressions on text shared by the training-data operators.

Words are runs of anything but ASCII white space, and case folding touches
ASCII letters only, so results do not depend on locale or Unicode tables.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_BREAK = "[\\x20\\x09-\\x0D]+"


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Drop ASCII white space at both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold_case(text: Column) -> Column:
    """Lower-case the letters A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a non-null text in order; no words give an empty array."""
    stripped = strip(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, WORD_BREAK))


def row_key(doc_id: Column, text: Column) -> Column:
    """Two numbers that tell rows apart even where ids are null or repeat over different texts."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.xxhash64(text, doc_id, F.lit(1)).alias("b"))
