"""Extensions, suffix tests and language names derived from file paths."""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusforge.config import UNKNOWN_LANGUAGE

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_extension(path: str | Column) -> Column:
    """Lower-cased text after the last dot of the whole path; ``""`` without a dot.

    ``a/B.JCL`` gives ``jcl`` and ``a.b/c`` gives ``b/c``; NULL gives ``""``.
    """
    p = _col(path)
    return F.when(p.contains("."), F.lower(F.substring_index(p, ".", -1))).otherwise(F.lit(""))


def normalized_extension(ext: str | Column) -> Column:
    """Lower-case, leading dots removed, NULL as ``""``; nothing is trimmed."""
    return F.regexp_replace(F.lower(F.coalesce(_col(ext), F.lit(""))), r"^\.+", "")


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(_col(c), _UPPER, _LOWER)


def has_suffix(path: str | Column, extensions: Iterable[str], ignore_case: bool = False) -> Column:
    """True when the path ends in a dot followed by one of ``extensions``.

    The test is case-sensitive unless ``ignore_case``, which folds ASCII
    letters only.
    """
    p = ascii_lower(path) if ignore_case else _col(path)
    exts = [e.lower() if ignore_case else e for e in extensions]
    return reduce(lambda a, b: a | b, [p.endswith("." + e) for e in exts], F.lit(False))


def string_map(mapping: Mapping[str, object]) -> Column:
    """A literal map column (folded to a constant by the optimizer)."""
    items = []
    for k, v in mapping.items():
        items.append(F.lit(k))
        items.append(F.array(*[F.lit(x) for x in v]) if isinstance(v, (tuple, list)) else F.lit(v))
    return F.create_map(*items)


def language_of(extension: str | Column, language_map: Mapping[str, str]) -> Column:
    """Language named by an extension (leading dots removed), else ``UNKNOWN``."""
    e = F.regexp_replace(F.lower(F.coalesce(_col(extension), F.lit(""))), r"^\.+", "")
    return F.coalesce(F.try_element_at(string_map(language_map), e), F.lit(UNKNOWN_LANGUAGE))


def extension_allowed(
    extension: str | Column, requested_language: str | Column, allow_lists: Mapping[str, tuple[str, ...]]
) -> Column:
    """True when the normalized extension is on the requested language's list.

    The list is chosen by the upper-cased requested language; a language that
    has no list allows every extension.
    """
    allowed = F.try_element_at(string_map(allow_lists), F.upper(_col(requested_language)))
    return F.coalesce(allowed.isNull() | F.array_contains(allowed, normalized_extension(extension)), F.lit(False))
