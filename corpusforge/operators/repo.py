"""Operators over the repository export: ``files``, ``contents`` and ``licenses``.

``files`` has one row per path in a repository snapshot and a blob ``id``; the
same blob can sit at many paths and in many repositories.  ``contents`` has
one row per blob id.  ``licenses`` has license rows per repository.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.config import REPO_EXTENSIONS
from corpusforge.functions.codecs import LATIN_1, base64_text
from corpusforge.functions.licensing import license_list, license_type
from corpusforge.functions.paths import has_suffix, language_of, path_extension
from corpusforge.session import ship_package

_ALL_REPO_EXTENSIONS = tuple(e for exts in REPO_EXTENSIONS.values() for e in exts)


def dedup_by_blob(files: DataFrame) -> DataFrame:
    """Keep one file per blob id: the greatest path, ties to the smallest repository.

    Paths compare in code-point order.  The top-1 window is planned with a
    partial group limit before its shuffle, so a blob held by a large share of
    all rows still sends at most one row per input partition across the
    network.  Returns ``id, repo_name, path``.
    """
    w = Window.partitionBy("id").orderBy(F.col("path").desc(), F.col("repo_name").asc())
    return (
        files.select("id", "repo_name", "path")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def filter_path_suffix(
    files: DataFrame, extensions: Iterable[str] = _ALL_REPO_EXTENSIONS, ignore_case: bool = False, path_col: str = "path"
) -> DataFrame:
    """Keep rows whose path ends in a dot and one of ``extensions``.

    Case-sensitive by default, as the repository query always was; with
    ``ignore_case`` ASCII letter case is ignored.  A plain ``endswith`` on a
    scan column reaches the Parquet reader as a pushed filter.
    """
    return files.where(has_suffix(path_col, extensions, ignore_case))


def with_extension(df: DataFrame, path_col: str = "path", out_col: str = "extension") -> DataFrame:
    """Add the lower-cased text after the last dot of the whole path."""
    return df.withColumn(out_col, path_extension(path_col))


def with_language(
    df: DataFrame, language_map: Mapping[str, str], ext_col: str = "extension", out_col: str = "language"
) -> DataFrame:
    """Add the language an extension names, ``UNKNOWN`` when none."""
    return df.withColumn(out_col, language_of(ext_col, language_map))


def filter_known_extensions(
    df: DataFrame, extensions: Iterable[str] = _ALL_REPO_EXTENSIONS, ext_col: str = "extension"
) -> DataFrame:
    """Keep rows whose derived extension is on any language's list."""
    return df.where(F.col(ext_col).isin(list(extensions)))


def filter_text_blobs(contents: DataFrame, max_size: int = 2_000_000) -> DataFrame:
    """Keep blobs that are not binary and strictly smaller than ``max_size`` bytes.

    NULL ``binary`` or NULL ``size`` drops the blob.  Both tests reach the
    Parquet scan as pushed filters.
    """
    return contents.where((F.col("binary") == F.lit(False)) & (F.col("size") < F.lit(max_size)))


def join_contents(files: DataFrame, contents: DataFrame) -> DataFrame:
    """Inner equi-join of files and blob rows on ``id``.

    A blob id shared by very many files makes one side of this join skewed;
    adaptive execution splits that partition, since the blob side holds one
    row per id.
    """
    return files.join(contents, on="id", how="inner")


def join_licenses(df: DataFrame, licenses: DataFrame) -> DataFrame:
    """Left equi-join on ``repo_name``: every license row of a repository yields a row.

    A repository without a license row keeps its files with a NULL license.
    The planner broadcasts the license side only when its measured size is
    under the broadcast threshold and shuffles both sides otherwise.
    """
    return df.join(licenses.select("repo_name", "license"), on="repo_name", how="left")


def decode_content(
    df: DataFrame,
    content_col: str = "content",
    content_format: str = "base64",
    charset: str = LATIN_1,
    text_col: str = "text",
    ok_col: str = "ok",
) -> DataFrame:
    """Decode repository content to text and mark undecodable rows.

    ``content_format`` is ``base64`` (strict standard alphabet, padding
    optional but complete when present) or ``plain`` (already text).  The
    bytes are read in ``charset``: Latin-1 never fails, UTF-8 must be valid.
    """
    if charset.strip().upper().replace("_", "-") not in ("ISO-8859-1", "LATIN-1", "LATIN1", "ISO8859-1", "UTF-8", "UTF8"):
        # Other charsets are read by a Python helper, which the workers must be able to import.
        ship_package(df.sparkSession)
    c = F.col(content_col)
    if content_format == "base64":
        text = base64_text(c, charset)
    elif content_format == "plain":
        text = c
    else:
        raise ValueError(f"unknown content format: {content_format!r}")
    return df.withColumn(text_col, text).withColumn(ok_col, F.col(text_col).isNotNull())


def decode_base64_content(df: DataFrame, content_col: str = "content", charset: str = LATIN_1) -> DataFrame:
    """Decode base64 content read as ``charset`` into ``text``; ``ok`` is false when it fails."""
    return decode_content(df, content_col, "base64", charset, "text", "ok")


def with_license_type(
    df: DataFrame, permissive_keys: Iterable[str], license_col: str = "license", exact_only: bool = False
) -> DataFrame:
    """Add ``license_type``: ``permissive`` or ``no_license``."""
    return df.withColumn("license_type", license_type(license_col, permissive_keys, exact_only))


def with_license_list(df: DataFrame, license_col: str = "license") -> DataFrame:
    """Add ``licenses``: the license name in a list, or ``[]`` when absent."""
    return df.withColumn("licenses", license_list(license_col))
