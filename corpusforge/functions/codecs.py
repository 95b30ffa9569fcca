"""Decoding of base64 content, gzip objects and charsets.

Base64 and the two charsets Spark reads strictly (Latin-1 and UTF-8) are
decoded inside the JVM.  Gzip and the other catalog charsets have no Spark
function, so :func:`open_blob` runs Python's ``zlib`` and ``codecs`` over Arrow
batches; it is a small per-value helper with no state.
"""

from __future__ import annotations

import codecs
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Standard base64 (A-Z a-z 0-9 + /): whole groups of four, then an optional last
# group of two or three characters whose '=' padding may be left out but, when
# present, must complete the group.  White space or any other character fails.
# Written as one flat character-class test plus length rules, which Java checks
# in a single pass without backtracking, however long the text:
#   no padding  -> the length is not 1 modulo 4;
#   padding     -> at most two '=' and the whole length is a multiple of 4.
BASE64_CHARS = r"\A[A-Za-z0-9+/]*={0,2}\z"
LATIN_1 = "ISO-8859-1"
UTF_8 = "UTF-8"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base64_bytes(text: str | Column) -> Column:
    """Bytes of strict standard base64 text; NULL when the text is not valid."""
    t = _col(text)
    n = F.length(t)
    valid = t.rlike(BASE64_CHARS) & F.when(t.endswith("="), n % 4 == 0).otherwise(n % 4 != 1)
    return F.when(valid, F.try_to_binary(t, F.lit("base64")))


def decode_bytes(data: str | Column, charset: str = LATIN_1) -> Column:
    """Text of bytes in a fixed charset; NULL when they are not valid in it.

    Latin-1 maps each byte to the code point of equal value and never fails.
    UTF-8 must be well formed (no surrogates or overlong forms).  Other
    charsets go through :func:`decode_with_charset`.
    """
    b = _col(data)
    name = charset.strip().upper().replace("_", "-")
    if name in ("ISO-8859-1", "LATIN-1", "LATIN1", "ISO8859-1"):
        return F.decode(b, LATIN_1)
    if name in ("UTF-8", "UTF8"):
        s = b.cast("string")
        return F.when(F.is_valid_utf8(s), s)
    return decode_with_charset(b, F.lit(charset))


def base64_text(text: str | Column, charset: str = LATIN_1) -> Column:
    """Decode base64 text and read the bytes in ``charset``; NULL when either step fails."""
    return decode_bytes(base64_bytes(text), charset)


# Charset names a catalog row may declare, matched case-insensitively, and the
# Python codec that reads each.  UTF-16 is handled apart (see _decode_one).
_CODECS = {
    "utf-8": "utf-8",
    "iso-8859-1": "latin-1",
    "windows-1252": "cp1252",
    "ibm037": "cp037",
}


def _decode_one(raw: bytes, encoding: str | None) -> str | None:
    """Strictly decode ``raw`` in ``encoding``; None for bad bytes or an unknown name."""
    if raw is None or encoding is None:
        return None
    name = encoding.lower()
    try:
        if name == "utf-16":
            # Byte order from a leading byte-order mark, which is dropped; else little-endian.
            if raw[:2] == b"\xff\xfe":
                return raw[2:].decode("utf-16-le")
            if raw[:2] == b"\xfe\xff":
                return raw[2:].decode("utf-16-be")
            return raw.decode("utf-16-le")
        codec = _CODECS.get(name)
        if codec is None:
            return None
        return codecs.decode(raw, codec, "strict")
    except (UnicodeDecodeError, ValueError):
        return None


def _gunzip(payload: bytes | None) -> bytes | None:
    """Bytes of one complete gzip stream; None when cut short, not gzip or corrupt."""
    if payload is None:
        return None
    d = zlib.decompressobj(16 + zlib.MAX_WBITS)
    try:
        out = d.decompress(payload)
        out += d.flush()
    except zlib.error:
        return None
    if not d.eof or d.unused_data:
        return None
    return out


def read_payload(payload: bytes | None, encoding: str | None) -> tuple[bool, str | None]:
    """Whether a stored object is one complete gzip stream, and its strictly decoded text or None."""
    raw = _gunzip(payload)
    return raw is not None, None if raw is None else _decode_one(raw, encoding)


@pandas_udf(T.BinaryType())
def gunzip(payload: pd.Series) -> pd.Series:
    """Uncompress each payload as one gzip stream; NULL on any failure."""
    return payload.map(_gunzip)


@pandas_udf(T.StringType())
def decode_with_charset(raw: pd.Series, encoding: pd.Series) -> pd.Series:
    """Strictly decode each value in its own charset; NULL on any failure."""
    return pd.Series([_decode_one(r, e) for r, e in zip(raw, encoding)], dtype=object)


@pandas_udf(T.StructType([T.StructField("unzipped", T.BooleanType()), T.StructField("content", T.StringType())]))
def _open_blob(payload: pd.Series, encoding: pd.Series) -> pd.DataFrame:
    opened = [read_payload(p, e) for p, e in zip(payload, encoding)]
    unzipped, content = zip(*opened) if opened else ((), ())
    return pd.DataFrame({"unzipped": pd.Series(unzipped, dtype=bool), "content": pd.Series(content, dtype=object)})


def open_blob(payload: str | Column, encoding: str | Column) -> Column:
    """Gunzip a stored object and decode it in its declared charset, in one pass.

    Returns ``struct<unzipped boolean, content string>``: ``unzipped`` says the
    payload was one complete gzip stream, ``content`` is the strictly decoded
    text or NULL.  Only UTF-8, ISO-8859-1, windows-1252, UTF-16 and IBM037
    (EBCDIC code page 37) are read; any other name gives NULL content.
    """
    return _open_blob(_col(payload), _col(encoding))
