"""Reading the raw input tables.

Inputs are Parquet tables laid out as ``<root>/<name>.parquet``; any other
source works too, since every plan takes DataFrames.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusforge.config import language_list
from corpusforge.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from corpusforge.session import path_exists


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class RepoTables(NamedTuple):
    """The three relations of a repository export, narrowed to the columns a build uses."""

    files: DataFrame
    contents: DataFrame
    licenses: DataFrame


def scan_repo_tables(files: DataFrame, contents: DataFrame, licenses: DataFrame) -> RepoTables:
    """Select only the nine columns a build reads, so the scans prune the rest."""
    return RepoTables(
        files.select("id", "repo_name", "path"),
        contents.select("id", "content", "binary", "size"),
        licenses.select("repo_name", "license"),
    )


def read_repo_tables(spark: SparkSession, root: str, files: str = "repo_files", contents: str = "repo_contents",
                     licenses: str = "repo_licenses") -> RepoTables:
    """Read a repository export stored as Parquet tables under ``root``."""
    return scan_repo_tables(read_table(spark, root, files), read_table(spark, root, contents),
                            read_table(spark, root, licenses))


def read_catalog(spark: SparkSession, root: str, name: str = "file_catalog") -> DataFrame:
    """Read the catalog columns a build uses, with commit times as wall-clock values."""
    df = read_table(spark, root, name)
    return df.select(*[F.col(c) for c in CATALOG_COLUMNS]).withColumn(
        "committer_date", F.col("committer_date").cast("timestamp_ntz")
    )


def read_blob_store(spark: SparkSession, root: str, name: str = "blob_store") -> DataFrame:
    """Read the blob store as ``(blob_id, payload)``."""
    return read_table(spark, root, name).select("blob_id", "payload")


def read_catalog_by_language(spark: SparkSession, root: str, languages: Iterable[str]) -> DataFrame:
    """Read a catalog stored as one Parquet folder per language, ``<root>/<language>/``.

    Only the requested languages' folders are listed and read; the name is
    used as the folder name verbatim, so the match is exact.  Rows come back
    tagged ``requested_language``; a language asked for twice yields its rows
    twice, and a language without a folder yields none.
    """
    frames = []
    for lang in language_list(languages):
        path = f"{root.rstrip('/')}/{lang}"
        if not path_exists(spark, path):
            continue
        df = spark.read.parquet(path).select(*[F.col(c) for c in CATALOG_COLUMNS])
        frames.append(
            df.withColumn("committer_date", F.col("committer_date").cast("timestamp_ntz")).withColumn(
                "requested_language", F.lit(lang)
            )
        )
    if not frames:
        tagged = T.StructType(CATALOG_SCHEMA.fields + [T.StructField("requested_language", T.StringType())])
        return spark.createDataFrame([], tagged)
    return reduce(lambda a, b: a.unionByName(b), frames)
