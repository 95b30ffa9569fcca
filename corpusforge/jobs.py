"""Ready-made jobs over a folder of input tables.

Each function takes a session and the folder holding the input tables
(``<root>/<name>.parquet``: ``file_catalog``, ``blob_store``, ``repo_files``,
``repo_contents``, ``repo_licenses``, ``jsonl_uploads``, ``published_rows``)
and returns a DataFrame.  Jobs that write (the corpus build, the export, the
JSONL sinks) write under the cluster's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.config import DEFAULT_EXPORT_LANGUAGES, DEFAULT_LANGUAGES, CorpusConfig
from corpusforge.operators import catalog as cat_ops
from corpusforge.operators import gate, repo
from corpusforge.operators.closest_copy import closest_repo_copy as _closest_copy
from corpusforge.operators.components import repo_blob_components as _components
from corpusforge.operators.partitioning import spread_keys
from corpusforge.plans import audit, reports
from corpusforge.plans.build import assemble_corpus, build_corpus as _build, corpus_frames, ingest_report_frame
from corpusforge.plans.build import corpus_counts as _corpus_counts
from corpusforge.plans.catalog_ingest import ingest_catalog as _ingest_catalog
from corpusforge.plans.export import export_languages as _export, export_report as _export_report
from corpusforge.plans.repo_ingest import ingest_repo_tables as _ingest_repo
from corpusforge.schema import CORPUS_SCHEMA, PROJECTED_CATALOG_COLUMNS
from corpusforge.session import work_path
from corpusforge.sources import jsonl, published
from corpusforge.sources.tables import read_blob_store, read_catalog, read_repo_tables, read_table

CONFIG = CorpusConfig()


# ---- inputs -----------------------------------------------------------------

def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_files").select("id", "repo_name", "path")


def _contents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_contents").select("id", "content", "binary", "size")


def _licenses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "repo_licenses").select("repo_name", "license")


def _decoded(spark: SparkSession, root: str, charset: str = "ISO-8859-1") -> DataFrame:
    contents = _contents(spark, root).where(F.col("content").isNotNull())
    return repo.decode_content(contents, "content", "base64", charset, "text", "ok")


# ---- repository export -----------------------------------------------------

def join_contents(spark: SparkSession, root: str) -> DataFrame:
    """Every file row with its blob row attached by id."""
    return repo.join_contents(_files(spark, root), _contents(spark, root)).select(
        "repo_name", "path", "id", "content", "binary", "size"
    )


def join_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every file row with each license row of its repository (NULL when none)."""
    return repo.join_licenses(_files(spark, root), _licenses(spark, root)).select("repo_name", "path", "id", "license")


def with_extension(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased extension of every distinct repository path."""
    return repo.with_extension(_files(spark, root).select("path").distinct()).select("path", "extension")


def with_language(spark: SparkSession, root: str) -> DataFrame:
    """Extension and mainframe language of every distinct repository path."""
    paths = repo.with_extension(_files(spark, root).select("path").distinct())
    return repo.with_language(paths, CONFIG.repo_language_map()).select("path", "extension", "language")


def decode_base64_content(spark: SparkSession, root: str) -> DataFrame:
    """Base64 content decoded as Latin-1, with undecodable rows marked."""
    return _decoded(spark, root).select("id", "text", "ok")


def decode_repo_content_utf8(spark: SparkSession, root: str) -> DataFrame:
    """Base64 content decoded as UTF-8, with undecodable rows marked."""
    return _decoded(spark, root, "UTF-8").select("id", "text", "ok")


def with_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Line count of every decodable repository text."""
    return gate.with_line_count(_decoded(spark, root).where("ok"), "text").select("id", "num_lines")


def with_token_count(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace token count of every decodable repository text."""
    return gate.with_token_count(_decoded(spark, root).where("ok"), "text").select("id", "num_tokens")


def size_gate(spark: SparkSession, root: str) -> DataFrame:
    """Decodable repository texts that pass the gate, with their counts."""
    return gate.size_gate(_decoded(spark, root).where("ok"), "text", CONFIG.limits).select(
        "id", "num_lines", "num_tokens"
    )


def drop_missing_content(spark: SparkSession, root: str) -> DataFrame:
    """Repository blobs whose content is neither NULL nor empty."""
    return gate.drop_missing_content(_contents(spark, root)).select("id", "size", "binary")


def filter_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Decodable repository texts whose line count is in range."""
    lim = CONFIG.limits
    counted = gate.with_line_count(_decoded(spark, root).where("ok"), "text")
    return gate.filter_line_count(counted, "num_lines", lim.min_lines, lim.max_lines).select("id", "num_lines")


def filter_token_budget(spark: SparkSession, root: str) -> DataFrame:
    """Decodable repository texts within the token ceiling."""
    counted = gate.with_token_count(_decoded(spark, root).where("ok"), "text")
    return gate.filter_token_budget(counted, "num_tokens", CONFIG.limits.max_tokens).select("id", "num_tokens")


def filter_path_suffix(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose path ends in a mainframe extension, case-sensitively."""
    return repo.filter_path_suffix(_files(spark, root), CONFIG.repo_extension_list).select("repo_name", "path", "id")


def filter_path_suffix_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose path ends in a mainframe extension, ignoring ASCII case."""
    return repo.filter_path_suffix(_files(spark, root), CONFIG.repo_extension_list, ignore_case=True).select(
        "repo_name", "path", "id"
    )


def filter_known_extensions(spark: SparkSession, root: str) -> DataFrame:
    """File rows whose derived extension is on a language's list."""
    derived = repo.with_extension(_files(spark, root))
    return repo.filter_known_extensions(derived, CONFIG.repo_extension_list).select("repo_name", "path", "id", "extension")


def filter_text_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Blobs that are not binary and under the size limit."""
    return repo.filter_text_blobs(_contents(spark, root), CONFIG.limits.max_blob_size).select("id", "size")


def dedup_by_blob(spark: SparkSession, root: str) -> DataFrame:
    """One file per blob id: the greatest path, ties to the smallest repository."""
    return repo.dedup_by_blob(_files(spark, root)).select("id", "repo_name", "path")


def with_license_type(spark: SparkSession, root: str) -> DataFrame:
    """License label of every distinct license name."""
    names = _licenses(spark, root).select("license").distinct()
    return repo.with_license_type(names, CONFIG.permissive_licenses).select("license", "license_type")


def with_license_type_exact(spark: SparkSession, root: str) -> DataFrame:
    """License label of every distinct name by exact key match only."""
    names = _licenses(spark, root).select("license").distinct()
    return repo.with_license_type(names, CONFIG.permissive_licenses, exact_only=True).select("license", "license_type")


def with_license_list(spark: SparkSession, root: str) -> DataFrame:
    """License list of every distinct license name."""
    names = _licenses(spark, root).select("license").distinct()
    return repo.with_license_list(names).select("license", "licenses")


def ingest_repo_tables(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows of the repository export."""
    return _ingest_repo(read_repo_tables(spark, root), CONFIG)


# ---- catalog ------------------------------------------------------------------

def scan_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows of the default languages, tagged with the language asked for."""
    return cat_ops.scan_catalog(read_catalog(spark, root), DEFAULT_LANGUAGES)


def filter_language_extensions(spark: SparkSession, root: str) -> DataFrame:
    """Scanned catalog rows whose extension the requested language allows."""
    rows = cat_ops.filter_language_extensions(cat_ops.scan_catalog(read_catalog(spark, root), DEFAULT_LANGUAGES))
    return rows.select("blob_id", "requested_language", "language", "extension")


def fetch_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Uncompressed object of every catalog row (NULL when missing or broken)."""
    rows = read_catalog(spark, root).select("blob_id")
    return cat_ops.fetch_blobs(rows, read_blob_store(spark, root)).select("blob_id", "raw")


def _opened_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = read_catalog(spark, root).withColumn("requested_language", F.col("language"))
    keys = spread_keys(rows.select("blob_id", "src_encoding").distinct(), "blob_id")
    objects = cat_ops.open_objects(keys, read_blob_store(spark, root), CONFIG.limits)
    return cat_ops.join_on_object(rows, objects)


def decode_blob_content(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row's object decoded in the row's own charset."""
    rows = read_catalog(spark, root).select("blob_id", "src_encoding")
    keys = spread_keys(rows.distinct(), "blob_id")
    opened = cat_ops.open_keys(keys, read_blob_store(spark, root)).select("blob_id", "src_encoding", "content")
    return cat_ops.join_on_object(rows, opened).select("blob_id", "src_encoding", "content")


def project_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog row mapped to the eleven projected fields (content may be NULL)."""
    rows = read_catalog(spark, root)
    keys = spread_keys(rows.select("blob_id", "src_encoding").distinct(), "blob_id")
    opened = cat_ops.open_keys(keys, read_blob_store(spark, root)).select("blob_id", "src_encoding", "content")
    return cat_ops.project_catalog(cat_ops.join_on_object(rows, opened)).select(*PROJECTED_CATALOG_COLUMNS)


def normalize_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every readable catalog file that passes the gate, in corpus shape (no language or extension test)."""
    kept = _opened_rows(spark, root).where(F.col("reject_reason").isNull())
    return cat_ops.normalize_catalog(cat_ops.project_catalog(kept))


def with_commit_date(spark: SparkSession, root: str) -> DataFrame:
    """ISO-8601 commit time per distinct catalog blob id."""
    return reports.commit_dates(read_catalog(spark, root))


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Corpus rows of the default catalog languages."""
    return _ingest_catalog(read_catalog(spark, root), read_blob_store(spark, root), DEFAULT_LANGUAGES, CONFIG)


# ---- builds, exports and sinks -----------------------------------------------------

def build_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Build the corpus from the default languages and the repository export; returns it as written."""
    result = _build(
        spark, work_path(spark, "corpus"), read_catalog(spark, root), read_blob_store(spark, root),
        read_repo_tables(spark, root), DEFAULT_LANGUAGES, CONFIG,
    )
    return result.corpus


def build_catalog_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Build the corpus from the catalog alone; returns it as written."""
    result = _build(
        spark, work_path(spark, "catalog-corpus"), read_catalog(spark, root), read_blob_store(spark, root),
        None, DEFAULT_LANGUAGES, CONFIG,
    )
    return result.corpus


def _built_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The rows a default build writes, without writing them."""
    cat, rep = corpus_frames(
        read_catalog(spark, root), read_blob_store(spark, root), read_repo_tables(spark, root), DEFAULT_LANGUAGES, CONFIG
    )
    return assemble_corpus(cat, rep, spark, CONFIG)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Kept and rejected rows by reason, per source and requested language."""
    cat, rep = corpus_frames(
        read_catalog(spark, root), read_blob_store(spark, root), read_repo_tables(spark, root), DEFAULT_LANGUAGES, CONFIG
    )
    return ingest_report_frame(spark, cat, rep)


def corpus_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each input added to the default build, and the total."""
    return _corpus_counts(_built_corpus(spark, root), DEFAULT_LANGUAGES, include_repo_tables=True)


def export_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per-language export of the default export languages; returns the outputs read back."""
    return _export(
        spark, read_catalog(spark, root), read_blob_store(spark, root), work_path(spark, "export"),
        DEFAULT_EXPORT_LANGUAGES, CONFIG,
    ).rows


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """What the per-language export keeps and drops, for every catalog language."""
    return _export_report(read_catalog(spark, root), read_blob_store(spark, root), CONFIG)


def read_jsonl_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.jsonl`` upload file parsed into corpus columns, with file and line number."""
    lines = read_table(spark, root, "jsonl_uploads")
    files = lines.select("file_path").distinct().where(F.col("file_path").endswith(jsonl.JSONL_SUFFIX))
    return jsonl.read_jsonl_lines(lines, [r[0] for r in files.collect()])


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The published dataset, or no rows when none exists."""
    return published.read_published_or_empty(spark, f"{root.rstrip('/')}/published_rows.parquet").select(
        *CORPUS_SCHEMA.fieldNames()
    )


def write_corpus_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Write the published rows as JSONL and read them back."""
    out = work_path(spark, "corpus-jsonl")
    jsonl.write_jsonl(read_published(spark, root), out)
    return jsonl.read_corpus_jsonl(spark, out)


def write_jsonl_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Write the published rows as one JSONL output per language and read all back."""
    out = work_path(spark, "by-language")
    jsonl.write_jsonl_partitioned(read_published(spark, root), out, "language")
    return jsonl.read_jsonl_partitioned(spark, out, CORPUS_SCHEMA, "language").select(*CORPUS_SCHEMA.fieldNames())


# ---- reports ----------------------------------------------------------------------------

def approx_token_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate token percentiles of the built corpus, per source."""
    return reports.approx_token_quantiles(_built_corpus(spark, root))


def approx_distinct_repos(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct repositories per catalog language."""
    return reports.approx_distinct_repos(read_catalog(spark, root))


def approx_distinct_blobs(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct blob ids of the file listing."""
    return reports.approx_distinct_blobs(_files(spark, root))


def repo_blob_components(spark: SparkSession, root: str) -> DataFrame:
    """Repository families connected by shared blobs."""
    return _components(_files(spark, root))


def closest_repo_copy(spark: SparkSession, root: str) -> DataFrame:
    """For each repository the other one that holds most of its files."""
    return _closest_copy(_files(spark, root))


def catalog_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows listed more than once."""
    return reports.catalog_repeated_rows(read_catalog(spark, root))


def published_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Published rows that occur more than once."""
    return reports.published_repeats(read_published(spark, root))


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects and repository blobs nothing refers to."""
    return reports.orphan_objects(
        read_catalog(spark, root), read_blob_store(spark, root), _files(spark, root), _contents(spark, root)
    )


def extension_language_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows per language and extension, with the allow-list decision."""
    return reports.extension_language_matrix(read_catalog(spark, root), CONFIG.catalog_extensions)


def encoding_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch and decode outcomes per declared charset."""
    return reports.encoding_failure_report(read_catalog(spark, root), read_blob_store(spark, root))


def repo_license_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Repositories with more than one license row."""
    return reports.repo_license_conflicts(_licenses(spark, root), CONFIG.permissive_licenses)


def license_mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files and tokens per source and license label."""
    return reports.license_mix_by_source(_built_corpus(spark, root))


def suffix_case_misses(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated files lost only to the case-sensitive suffix test."""
    return reports.suffix_case_misses(_files(spark, root), CONFIG.repo_extension_list)


def corpus_stats_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files, tokens, lines and repositories per source and language."""
    return reports.corpus_stats_by_language(_built_corpus(spark, root))


def top_repos_by_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The 20 repositories contributing the most tokens."""
    return reports.top_repos_by_tokens(_built_corpus(spark, root), 20)


def blob_fanout(spark: SparkSession, root: str) -> DataFrame:
    """File rows, repositories and paths per blob id."""
    return reports.blob_fanout(_files(spark, root))


def fork_path_ties(spark: SparkSession, root: str) -> DataFrame:
    """Blob ids whose greatest path several repositories hold."""
    return reports.fork_path_ties(_files(spark, root))


def lost_by_dedup_order(spark: SparkSession, root: str) -> DataFrame:
    """Blobs lost because deduplication runs before the suffix test."""
    return reports.lost_by_dedup_order(_files(spark, root), CONFIG.repo_extension_list)


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files per source and power-of-two token bucket."""
    return reports.token_length_histogram(_built_corpus(spark, root))


def commit_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Catalog corpus files and tokens per language and commit month."""
    return reports.commit_month_counts(ingest_catalog(spark, root))


def cross_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Texts reaching the corpus from both sources."""
    return reports.cross_source_overlap(_built_corpus(spark, root))


def catalog_license_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows per language, delivered license label and the rule's label."""
    return reports.catalog_license_agreement(read_catalog(spark, root), CONFIG.permissive_licenses)


def upload_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per upload file: lines, accepted suffix, bad lines, lines without ``source``."""
    return reports.upload_file_summary(read_table(spark, root, "jsonl_uploads"))


def audit_published(spark: SparkSession, root: str) -> DataFrame:
    """Published rows that break what a corpus build guarantees, with the broken rules."""
    return audit.audit_published(read_published(spark, root), CONFIG)


def license_by_copy(spark: SparkSession, root: str) -> DataFrame:
    """Repository texts in the corpus whose license label depends on the copy that is kept."""
    return audit.license_by_copy(read_repo_tables(spark, root), CONFIG)
