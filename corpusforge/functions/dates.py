"""Commit-time formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_commit_date(ts: str | Column) -> Column:
    """ISO-8601 text of a wall-clock timestamp; microseconds only when not zero.

    Built from the cast of a ``TIMESTAMP_NTZ`` to string, which never depends
    on the session time zone.  That cast prints the fraction without trailing
    zeros (``.5``), so the fraction is padded back to six digits.  NULL gives
    NULL.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    text = t.cast("timestamp_ntz").cast("string")
    base = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    frac = F.when(
        F.length(text) > 19, F.concat(F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    ).otherwise(F.lit(""))
    return F.concat(base, frac)
