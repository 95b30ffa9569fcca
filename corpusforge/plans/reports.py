"""Reports over the inputs and the built corpus.

They answer the questions a data team asks before and after a build: which
inputs repeat, which blobs nothing refers to, which charsets fail, how the
corpus splits by source, language and license, and what the deduplication
and suffix rules cost.  All are distributed aggregates; none collects rows.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.config import CATALOG_EXTENSIONS, REPO_EXTENSIONS, SOURCE_CATALOG, SOURCE_REPO_TABLES
from corpusforge.functions.dates import iso_commit_date
from corpusforge.functions.json_lines import json_object_keys_strict
from corpusforge.functions.licensing import license_type
from corpusforge.functions.paths import ascii_lower, extension_allowed, has_suffix, normalized_extension
from corpusforge.functions.text import line_count
from corpusforge.operators.catalog import join_on_object, open_keys
from corpusforge.operators.partitioning import spread_keys
from corpusforge.operators.repo import dedup_by_blob
from corpusforge.schema import CORPUS_COLUMNS
from corpusforge.session import ship_package

_REPO_EXTS = tuple(e for exts in REPO_EXTENSIONS.values() for e in exts)


def approx_token_quantiles(corpus: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of tokens per file, per source.

    ``percentile_approx`` keeps a bounded sketch per group, so the rank error
    is at most ``1 / accuracy`` of the group size whatever the data volume.
    """
    q = F.percentile_approx("num_tokens", [0.5, 0.9, 0.99], accuracy)
    return corpus.groupBy("source").agg(q.alias("_q")).select(
        "source", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_distinct_repos(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct repositories per catalog language (HyperLogLog++)."""
    return catalog.groupBy("language").agg(F.approx_count_distinct("repo_name", rsd).cast("bigint").alias("n_repos"))


def approx_distinct_blobs(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct blob ids of the file listing, and its exact row count."""
    return files.agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("n_ids"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )


def catalog_repeated_rows(catalog: DataFrame) -> DataFrame:
    """Catalog blob ids listed more than once, with their copy count."""
    return (
        catalog.groupBy("blob_id")
        .agg(
            F.any_value("language").alias("language"),
            F.any_value("repo_name").alias("repo_name"),
            F.any_value("path").alias("path"),
            F.count(F.lit(1)).cast("bigint").alias("copies"),
        )
        .where(F.col("copies") >= 2)
    )


def published_repeats(published: DataFrame) -> DataFrame:
    """Published rows that occur more than once (all 13 columns equal, NULL equal to NULL).

    Rows are grouped once by the SHA-256 of all their columns, so their texts
    are read but never shuffled.
    """
    shown = ["repo_name", "file_path", "source", "num_tokens"]
    row = F.to_json(F.struct(*CORPUS_COLUMNS), {"ignoreNullFields": "false"})
    return (
        published.groupBy(F.sha2(row, 256).alias("digest"), *shown)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*shown, "copies")
    )


def orphan_objects(catalog: DataFrame, blob_store: DataFrame, files: DataFrame, contents: DataFrame) -> DataFrame:
    """Stored objects no catalog row names and repository blobs no file names (anti-joins on ids only)."""
    store = blob_store.select(F.col("blob_id").alias("id")).join(
        catalog.select(F.col("blob_id").alias("id")).distinct(), "id", "left_anti"
    )
    repo = contents.select("id").join(files.select("id").distinct(), "id", "left_anti")
    return store.select(F.lit("store_object").alias("kind"), "id").unionByName(
        repo.select(F.lit("repo_blob").alias("kind"), "id")
    )


def extension_language_matrix(
    catalog: DataFrame, allow_lists: Mapping[str, tuple[str, ...]] = CATALOG_EXTENSIONS
) -> DataFrame:
    """Rows per (language, normalized extension), and whether the allow-list keeps the pair."""
    return (
        catalog.select("language", normalized_extension("extension").alias("extension"))
        .groupBy("language", "extension")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .withColumn("kept", extension_allowed("extension", "language", allow_lists))
    )


def encoding_failure_report(catalog: DataFrame, blob_store: DataFrame) -> DataFrame:
    """Per declared charset: missing objects, broken gzip, undecodable bytes and readable text.

    Each distinct ``(blob_id, src_encoding)`` is opened once and the outcome
    joined back to the catalog rows, so repeated rows count every time.
    """
    rows = catalog.select("blob_id", "src_encoding")
    keys = spread_keys(rows.distinct(), "blob_id")
    opened = open_keys(keys, blob_store).select(
        "blob_id", "src_encoding", "found", "unzipped", F.col("content").isNotNull().alias("readable")
    )
    tagged = join_on_object(rows, opened)
    return tagged.groupBy("src_encoding").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(~F.col("found")).cast("bigint").alias("missing"),
        F.count_if(F.col("found") & ~F.col("unzipped")).cast("bigint").alias("bad_gzip"),
        F.count_if(F.col("unzipped") & ~F.col("readable")).cast("bigint").alias("undecodable"),
        F.count_if(F.col("readable")).cast("bigint").alias("readable"),
    )


def repo_license_conflicts(licenses: DataFrame, permissive_keys: Iterable[str]) -> DataFrame:
    """Repositories with two or more license rows, their distinct names and label count."""
    label = license_type("license", permissive_keys)
    return (
        licenses.groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.array_sort(F.collect_set("license")).alias("licenses"),
            F.count_distinct(label).cast("bigint").alias("n_labels"),
        )
        .where(F.col("n_rows") >= 2)
    )


def license_mix_by_source(corpus: DataFrame) -> DataFrame:
    """Corpus files and tokens per source and license label."""
    return corpus.groupBy("source", "license_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"), F.sum("num_tokens").cast("bigint").alias("n_tokens")
    )


def suffix_case_misses(files: DataFrame, extensions: Iterable[str] = _REPO_EXTS) -> DataFrame:
    """Deduplicated files whose suffix matches only when ASCII case is ignored, per extension."""
    exts = list(extensions)
    # Only blobs with some path matching ignoring case can have a kept path that does.
    kept = dedup_by_blob(files)
    lowered = ascii_lower("path")
    matched = F.coalesce(*[F.when(lowered.endswith("." + e), F.lit(e)) for e in exts])
    return (
        kept.where(~has_suffix("path", exts))
        .select(matched.alias("extension"))
        .where(F.col("extension").isNotNull())
        .groupBy("extension")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))
    )


def corpus_stats_by_language(corpus: DataFrame) -> DataFrame:
    """Files, tokens, lines and distinct repositories per source and language."""
    return corpus.groupBy("source", "language").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.sum("num_tokens").cast("bigint").alias("n_tokens"),
        F.sum(line_count("content")).cast("bigint").alias("n_lines"),
        F.count_distinct("repo_name").cast("bigint").alias("n_repos"),
    )


def top_repos_by_tokens(corpus: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` repositories contributing the most tokens (ties by name).

    The top-k is taken per partition before the final merge, so only ``k``
    rows per partition reach the last step.
    """
    per_repo = corpus.groupBy("repo_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"), F.sum("num_tokens").cast("bigint").alias("n_tokens")
    )
    top = per_repo.orderBy(F.col("n_tokens").desc(), F.col("repo_name").asc()).limit(k)
    # The window sees only the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(F.col("n_tokens").desc(), F.col("repo_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "repo_name", "n_files", "n_tokens")


def blob_fanout(files: DataFrame) -> DataFrame:
    """Rows, distinct repositories and distinct paths sharing each blob id."""
    return files.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_distinct("repo_name").cast("bigint").alias("n_repos"),
        F.count_distinct("path").cast("bigint").alias("n_paths"),
    )


def fork_path_ties(files: DataFrame) -> DataFrame:
    """Blob ids whose greatest path is held by two or more repositories, and the tie winner."""
    per_path = files.groupBy("id", "path").agg(
        F.count_distinct("repo_name").cast("bigint").alias("n_repos"), F.min("repo_name").alias("winner")
    )
    top = per_path.groupBy("id").agg(F.max(F.struct("path", "n_repos", "winner")).alias("t"))
    return top.select("id", "t.path", "t.n_repos", "t.winner").where(F.col("n_repos") >= 2)


def lost_by_dedup_order(files: DataFrame, extensions: Iterable[str] = _REPO_EXTS) -> DataFrame:
    """Blobs whose kept (greatest) path fails the suffix test while another path passes."""
    exts = list(extensions)
    per_blob = files.groupBy("id").agg(
        F.max("path").alias("kept_path"),
        F.count_distinct(F.when(has_suffix("path", exts), F.col("path"))).cast("bigint").alias("n_passing"),
    )
    return per_blob.where(~has_suffix("kept_path", exts) & (F.col("n_passing") > 0))


def token_length_histogram(corpus: DataFrame) -> DataFrame:
    """Files per source and power-of-two token bucket (``-1`` for zero tokens).

    The bucket is the bit length minus one, computed exactly from the binary
    form of the count rather than from a floating-point logarithm.
    """
    n = F.col("num_tokens")
    bucket = F.when(n > 0, F.length(F.bin(n)) - 1).otherwise(F.lit(-1)).cast("int")
    return corpus.groupBy("source", bucket.alias("bucket")).agg(F.count(F.lit(1)).cast("bigint").alias("n_files"))


def commit_month_counts(catalog_corpus: DataFrame) -> DataFrame:
    """Catalog corpus files and tokens per language and month of last commit."""
    month = F.substring("commit_date", 1, 7)
    return catalog_corpus.groupBy("language", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"), F.sum("num_tokens").cast("bigint").alias("n_tokens")
    )


def cross_source_overlap(corpus: DataFrame) -> DataFrame:
    """Texts that reach the corpus from both sources, told apart by their SHA-256.

    One pass over the corpus that shuffles digests, not texts.  Partial
    aggregation collapses repeated texts before the shuffle, so a text held
    by very many rows moves once per input partition.
    """
    stack = F.col("source") == F.lit(SOURCE_CATALOG)
    repo = F.col("source") == F.lit(SOURCE_REPO_TABLES)
    per_text = (
        corpus.groupBy(F.sha2("content", 256).alias("digest"))
        .agg(F.count_if(stack).alias("s"), F.count_if(repo).alias("b"))
        .where((F.col("s") > 0) & (F.col("b") > 0))
    )
    return per_text.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_texts"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("stack_rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("bigquery_rows"),
    )


def upload_file_summary(lines: DataFrame) -> DataFrame:
    """Per upload file: lines, whether its suffix is accepted, bad lines and lines without ``source``."""
    ship_package(lines.sparkSession)
    keys = json_object_keys_strict("line")
    is_object = keys.isNotNull()
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(~is_object).cast("bigint").alias("bad_lines"),
        F.count_if(is_object & ~F.array_contains(keys, "source")).cast("bigint").alias("no_source"),
    ).select("file_path", "n_lines", F.col("file_path").endswith(".jsonl").alias("accepted"), "bad_lines", "no_source")


def commit_dates(catalog: DataFrame) -> DataFrame:
    """ISO-8601 commit time per distinct catalog blob id."""
    return catalog.groupBy("blob_id").agg(F.any_value("committer_date").alias("committer_date")).select(
        "blob_id", iso_commit_date("committer_date").alias("commit_date")
    )


def catalog_license_agreement(catalog: DataFrame, permissive_keys: Iterable[str]) -> DataFrame:
    """Catalog rows per language, delivered license label and the label the license rule gives.

    Catalog labels pass into the corpus unchanged, so this shows where they
    disagree with the rule used for the repository export: a row counts as
    permissive by the rule when any of its detected licenses is.  Repeated
    rows count each time; a NULL delivered label forms its own group.
    """
    keys = sorted(permissive_keys)
    by_rule = F.when(
        F.exists(F.coalesce(F.col("detected_licenses"), F.array().cast("array<string>")),
                 lambda name: license_type(name, keys) == F.lit("permissive")),
        F.lit("permissive"),
    ).otherwise(F.lit("no_license"))
    return catalog.groupBy("language", "license_type", by_rule.alias("rule_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
