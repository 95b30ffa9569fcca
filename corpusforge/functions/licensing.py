"""License labels and license lists."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusforge.functions.text import strip_whitespace

PERMISSIVE = "permissive"
NO_LICENSE = "no_license"


def license_type(license_name: str | Column, permissive_keys: Iterable[str], exact_only: bool = False) -> Column:
    """Label a license name ``permissive`` or ``no_license``.

    The key is the name stripped of white space and lower-cased.  A key on the
    permissive list is permissive; unless ``exact_only``, so is a key that
    contains ``mit`` or ``apache`` or starts with ``bsd``.  An empty or NULL
    name has no license.  The label never filters a row.
    """
    c = F.col(license_name) if isinstance(license_name, str) else license_name
    k = F.lower(strip_whitespace(c))
    test = k.isin(sorted(permissive_keys))
    if not exact_only:
        test = test | k.contains("mit") | k.contains("apache") | k.startswith("bsd")
    return F.when(k.isNull() | (k == ""), F.lit(NO_LICENSE)).when(test, F.lit(PERMISSIVE)).otherwise(F.lit(NO_LICENSE))


def license_list(license_name: str | Column) -> Column:
    """The name, unchanged, as a one-element list; NULL or ``""`` gives ``[]``."""
    c = F.col(license_name) if isinstance(license_name, str) else license_name
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.array(c))
