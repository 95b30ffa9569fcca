"""Schemas of the corpus record and of the raw inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The corpus record, in output order.
CORPUS_SCHEMA = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("license_type", T.StringType()),
    T.StructField("licenses", T.ArrayType(T.StringType())),
    T.StructField("host_url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("num_tokens", T.LongType()),
    T.StructField("revision_id", T.StringType()),
    T.StructField("commit_date", T.StringType()),
    T.StructField("branch", T.StringType()),
])
CORPUS_COLUMNS: tuple[str, ...] = tuple(CORPUS_SCHEMA.fieldNames())

# The eleven fields a catalog row keeps after projection.
PROJECTED_CATALOG_COLUMNS: tuple[str, ...] = (
    "content", "licenses", "license_type", "host_url", "repo_name", "file_path",
    "language", "extension", "branch", "revision_id", "commit_date",
)

# Catalog columns a build reads; everything else in the catalog is pruned.
CATALOG_COLUMNS: tuple[str, ...] = (
    "blob_id", "src_encoding", "detected_licenses", "license_type", "repo_name", "path",
    "language", "extension", "branch_name", "revision_id", "committer_date",
)

CATALOG_SCHEMA = T.StructType([
    T.StructField("blob_id", T.StringType()),
    T.StructField("src_encoding", T.StringType()),
    T.StructField("detected_licenses", T.ArrayType(T.StringType())),
    T.StructField("license_type", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("branch_name", T.StringType()),
    T.StructField("revision_id", T.StringType()),
    T.StructField("committer_date", T.TimestampNTZType()),
])

# Reasons a row can be rejected, in the order the tests run.
REJECT_REASONS: tuple[str, ...] = ("bad_extension", "unreadable", "empty", "line_count", "token_count")
