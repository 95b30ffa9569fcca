"""Turn a repository export into corpus rows.

Plan: keep the files of blobs that have some mainframe path, keep one file
per blob (greatest path), keep paths with a mainframe suffix, attach license rows (which may repeat a file), decode and gate each
kept blob's text once (not binary, under the size limit), join the texts to
the files and label the license.  Deduplication runs before the suffix test
on purpose: a blob whose greatest path is not a mainframe file is not taken
from another of its paths.  No Python runs in this plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.config import HOST_URL, SOURCE_REPO_TABLES, CorpusConfig
from corpusforge.functions.licensing import license_list, license_type
from corpusforge.functions.paths import language_of, path_extension
from corpusforge.operators.gate import with_gate
from corpusforge.operators.partitioning import keep_wanted, spread_keys
from corpusforge.operators.repo import (
    decode_content,
    dedup_by_blob,
    filter_path_suffix,
    filter_text_blobs,
    join_contents,
    join_licenses,
)
from corpusforge.schema import CORPUS_COLUMNS
from corpusforge.sources.tables import RepoTables


def repo_texts(tables: RepoTables, kept_ids: DataFrame, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Decoded and gated text of every kept blob id, one row per id.

    Blobs without any mainframe path are left out where they are read, so
    only few texts that no kept file names are shuffled.

    Only text blobs (not binary, under the size limit) that some kept file
    names are decoded.  Returns ``id``, ``text``, ``num_lines``,
    ``num_tokens`` and ``_gate_reason``.
    """
    blobs = filter_text_blobs(tables.contents.select("id", "content", "binary", "size"), cfg.limits.max_blob_size)
    possible = filter_path_suffix(tables.files, cfg.repo_extension_list, cfg.suffix_ignore_case).select("id")
    wanted = keep_wanted(blobs.select("id", "content"), possible, "id", cfg.wanted_bits)
    named = spread_keys(wanted, "id").join(kept_ids, "id", "left_semi")
    decoded = decode_content(named, "content", cfg.repo_content_format, cfg.repo_charset, "text", "decoded")
    return with_gate(decoded.select("id", "text"), "text", cfg.limits, "_gate_reason")


def repo_outcomes(tables: RepoTables, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Rows that reach the extension test, with decoded text, counts and ``reject_reason``.

    One row per deduplicated, suffix-matching, text blob file and license row
    of its repository.  ``reject_reason`` is ``bad_extension``,
    ``unreadable``, ``empty``, ``line_count``, ``token_count`` or NULL (kept).

    License rows meet the file metadata, not the text; each text is decoded
    and gated once per blob id and joined last, on ``id``, where the texts
    are already partitioned.  So content crosses the network once, however
    large the license table.
    """
    exts, fold = cfg.repo_extension_list, cfg.suffix_ignore_case
    kept = filter_path_suffix(dedup_by_blob(tables.files), exts, fold)
    texts = repo_texts(tables, kept.select("id"), cfg)
    licensed = join_licenses(kept, tables.licenses)
    joined = join_contents(licensed, texts)
    derived = joined.withColumn("extension", path_extension("path")).withColumn(
        "language", language_of("extension", cfg.repo_language_map())
    )
    ext_ok = F.col("extension").isin(list(cfg.repo_extension_list))
    return derived.withColumn(
        "reject_reason", F.when(~ext_ok, F.lit("bad_extension")).otherwise(F.col("_gate_reason"))
    ).drop("_gate_reason")


def normalize_repo_rows(rows: DataFrame, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Give kept repository rows the 13-column corpus shape, ``source = 'bigquery'``.

    Repository rows have no commit data, so those three fields are ``""``.
    """
    return rows.select(
        F.col("text").alias("content"),
        F.col("repo_name"),
        F.col("path").alias("file_path"),
        F.col("language"),
        F.col("extension"),
        license_type("license", cfg.permissive_licenses, cfg.license_exact_only).alias("license_type"),
        license_list("license").alias("licenses"),
        F.lit(HOST_URL).alias("host_url"),
        F.lit(SOURCE_REPO_TABLES).alias("source"),
        F.col("num_tokens").cast("bigint").alias("num_tokens"),
        F.lit("").alias("revision_id"),
        F.lit("").alias("commit_date"),
        F.lit("").alias("branch"),
    ).select(*CORPUS_COLUMNS)


def ingest_repo_tables(tables: RepoTables, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Corpus rows of a repository export."""
    return normalize_repo_rows(repo_outcomes(tables, cfg).where(F.col("reject_reason").isNull()), cfg)
