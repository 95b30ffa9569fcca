"""Line and whitespace-token counts that match Python's ``str`` rules.

Python's ``str.splitlines`` breaks on CR LF taken together and on ten single
characters, and ``str.split()`` separates on 29 white-space characters.  Both
rules are written out here as Java regular-expression classes so that Spark
counts them without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line-break characters of str.splitlines: LF, VT, FF, CR, FS, GS, RS, NEL, LS, PS.
LINE_BREAK_CLASS = r"\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}"

# White-space characters of str.split(): TAB..CR, FS..SPACE, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD..HAIR SPACE, LS, PS, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    r"\t-\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# The 23 characters of that set that Java's \s does not know: FS..US, NEL, NBSP, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LS, PS, NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
# Java's \s is exactly the rest: TAB, LF, VT, FF, CR and SPACE.
NON_ASCII_WHITESPACE = (
    "\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_BREAK = rf"\r\n|[{LINE_BREAK_CLASS}]"
_NOT_BREAK = rf"\A[^{LINE_BREAK_CLASS}]\z"
_STRIP = rf"\A[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_count(text: str | Column) -> Column:
    """Number of lines as ``len(text.splitlines())``; NULL stays NULL.

    Counts every break, then adds one when the last character is not a break
    (a last line without a final break still counts).  Only the last
    character is tested, so the text is scanned once.
    """
    t = _col(text)
    breaks = F.regexp_count(t, F.lit(_BREAK))
    tail = F.when(F.substring(t, -1, 1).rlike(_NOT_BREAK), F.lit(1)).otherwise(F.lit(0))
    return (breaks + tail).cast("bigint")


def whitespace_token_count(text: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters, as ``len(text.split())``.

    The non-ASCII separators are first mapped to a space character by
    character (``translate``), so the count can use Java's small ``\\S``
    class instead of testing every character against 29 ranges.
    """
    folded = F.translate(_col(text), NON_ASCII_WHITESPACE, " " * len(NON_ASCII_WHITESPACE))
    return F.regexp_count(folded, F.lit(r"\S+")).cast("bigint")


def strip_whitespace(text: str | Column) -> Column:
    """Remove Python white space from both ends, as ``str.strip()`` does."""
    return F.regexp_replace(_col(text), _STRIP, "")
