"""Build the corpus from the catalog and, optionally, the repository export.

The corpus is the multiset union of each requested catalog language's rows
and the repository rows; nothing is deduplicated within or across inputs.
It is written as JSONL in one job, replacing earlier output.  The job also
reports, per input, the kept rows and the rows each test rejected; those
counts are gathered while the write runs, so the inputs are read once.  The
counters sit above the union of the tagged rows, in the write's final stage:
Spark applies a result task's metrics once per partition, so a task retried
after a lost executor does not count twice (counters in a shuffle-map stage
would be re-added when that stage is recomputed).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusforge.config import DEFAULT_LANGUAGES, SOURCE_CATALOG, SOURCE_REPO_TABLES, CorpusConfig, language_list
from corpusforge.operators.catalog import normalize_catalog, project_catalog
from corpusforge.plans.catalog_ingest import catalog_tagged
from corpusforge.plans.repo_ingest import normalize_repo_rows, repo_outcomes
from corpusforge.schema import CORPUS_SCHEMA, REJECT_REASONS
from corpusforge.sources.jsonl import read_corpus_jsonl, write_jsonl
from corpusforge.sources.objects import ObjectStore
from corpusforge.sources.tables import RepoTables

REPORT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("requested_language", T.StringType()),
    T.StructField("kept", T.LongType()),
    *[T.StructField(r, T.LongType()) for r in REJECT_REASONS],
])

REPO_INPUT = "repo_tables"


def union_sources(frames: Iterable[DataFrame], spark: SparkSession, schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """UNION ALL by column name; no frames gives an empty frame with ``schema``."""
    frames = list(frames)
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def _report_metrics(groups: list[str | None], group_col: str | None) -> list:
    """One count per (group, outcome): aggregate expressions for ``observe``."""
    metrics = []
    for gi, g in enumerate(groups):
        in_group = F.lit(True) if group_col is None else (F.col(group_col) == F.lit(g))
        metrics.append(F.count_if(in_group & F.col("reject_reason").isNull()).alias(f"g{gi}_kept"))
        for r in REJECT_REASONS:
            metrics.append(F.count_if(in_group & (F.col("reject_reason") == F.lit(r))).alias(f"g{gi}_{r}"))
    return metrics


def ingest_report_frame(spark: SparkSession, catalog_rows: DataFrame | None, repo_rows: DataFrame | None) -> DataFrame:
    """Kept and rejected rows per (source, requested_language), as a distributed aggregate."""
    counts = [F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("kept")] + [
        F.count_if(F.col("reject_reason") == F.lit(r)).cast("bigint").alias(r) for r in REJECT_REASONS
    ]
    parts = []
    if catalog_rows is not None:
        parts.append(
            catalog_rows.groupBy(F.lit(SOURCE_CATALOG).alias("source"), F.col("requested_language")).agg(*counts)
        )
    if repo_rows is not None:
        parts.append(
            repo_rows.groupBy(
                F.lit(SOURCE_REPO_TABLES).alias("source"), F.lit(None).cast("string").alias("requested_language")
            ).agg(*counts)
        )
    return union_sources(parts, spark, REPORT_SCHEMA)


def corpus_counts(corpus: DataFrame, languages: Iterable[str], include_repo_tables: bool) -> DataFrame:
    """Rows each input added to the corpus, and the total (input NULL).

    Every requested language and the repository input get a row, 0 when they
    added nothing; the total row is present even for an empty corpus.
    """
    spark = corpus.sparkSession
    inputs = list(dict.fromkeys(language_list(languages))) + ([REPO_INPUT] if include_repo_tables else [])
    tagged = corpus.select(
        F.when(F.col("source") == SOURCE_CATALOG, F.col("language")).otherwise(F.lit(REPO_INPUT)).alias("input")
    )
    # Kept to the requested inputs, so the broadcast side has at most len(inputs) rows.
    per_input = tagged.where(F.col("input").isin(inputs)).groupBy("input").agg(F.count(F.lit(1)).alias("n"))
    expected = spark.createDataFrame([(i,) for i in inputs], "input string")
    rows = expected.join(F.broadcast(per_input), "input", "left").select(
        "input", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")
    )
    total = corpus.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        F.lit(None).cast("string").alias("input"), "n_rows"
    )
    return rows.unionByName(total)


class UnreadableCatalogError(RuntimeError):
    """Too many catalog objects could not be read; the corpus would be silently small."""


def check_unreadable(report_rows: list[tuple], max_fraction: float | None) -> None:
    """Fail when the unreadable share of fetched catalog rows exceeds ``max_fraction``.

    Rows rejected for their extension were never fetched and do not count.
    """
    if max_fraction is None:
        return
    idx = {name: i for i, name in enumerate(REPORT_SCHEMA.fieldNames())}
    fetched = unreadable = 0
    for row in report_rows:
        if row[idx["source"]] != SOURCE_CATALOG:
            continue
        unreadable += row[idx["unreadable"]]
        fetched += sum(row[idx[c]] for c in ("kept", "unreadable", "empty", "line_count", "token_count"))
    if fetched and unreadable / fetched > max_fraction:
        raise UnreadableCatalogError(
            f"{unreadable} of {fetched} fetched catalog rows were unreadable (limit {max_fraction:.1%})"
        )


@dataclass
class BuildResult:
    """What a build leaves behind: the written corpus, the folder of just this version, and its two reports."""

    output: str
    version: str
    corpus: DataFrame
    report: DataFrame
    counts: DataFrame


def corpus_frames(
    catalog: DataFrame | None,
    blob_store: DataFrame | ObjectStore | None,
    repo_tables: RepoTables | None,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    cfg: CorpusConfig = CorpusConfig(),
) -> tuple[DataFrame | None, DataFrame | None]:
    """Tagged catalog rows and tagged repository rows (either may be None)."""
    langs = language_list(languages)
    cat = catalog_tagged(catalog, blob_store, langs, cfg) if langs else None
    repo = repo_outcomes(repo_tables, cfg) if repo_tables is not None else None
    return cat, repo


def assemble_corpus(cat: DataFrame | None, repo: DataFrame | None, spark: SparkSession,
                    cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """The corpus rows of tagged inputs: kept rows only, in corpus shape."""
    frames = []
    if cat is not None:
        frames.append(normalize_catalog(project_catalog(cat.where(F.col("reject_reason").isNull()))))
    if repo is not None:
        frames.append(normalize_repo_rows(repo.where(F.col("reject_reason").isNull()), cfg))
    return union_sources(frames, spark)


def build_corpus(
    spark: SparkSession,
    output: str,
    catalog: DataFrame | None = None,
    blob_store: DataFrame | ObjectStore | None = None,
    repo_tables: RepoTables | None = None,
    languages: Iterable[str] | None = None,
    cfg: CorpusConfig = CorpusConfig(),
) -> BuildResult:
    """Build the corpus and write it as JSONL to ``output``, replacing earlier output.

    ``languages=None`` means the three default catalog languages and ``[]``
    none, as does a missing ``catalog``; a language listed twice contributes
    twice.  Repository rows are included when ``repo_tables`` is given.  The
    output location only ever shows a complete run that passed the check of
    unreadable objects; until then it keeps the earlier corpus.
    """
    if languages is None:
        languages = DEFAULT_LANGUAGES if catalog is not None else []
    langs = language_list(languages)
    cat, repo = corpus_frames(catalog, blob_store, repo_tables, langs, cfg)
    groups = list(dict.fromkeys(langs))
    cat_obs = repo_obs = None
    if cat is not None:
        cat_obs = Observation("catalog_outcomes")
        cat = cat.observe(cat_obs, *_report_metrics(groups, "requested_language"))
    if repo is not None:
        repo_obs = Observation("repo_outcomes")
        repo = repo.observe(repo_obs, *_report_metrics([None], None))
    rows = []

    def check_outcomes() -> None:
        if cat_obs is not None:
            got = cat_obs.get
            for gi, g in enumerate(groups):
                rows.append((SOURCE_CATALOG, g, int(got[f"g{gi}_kept"]), *[int(got[f"g{gi}_{r}"]) for r in REJECT_REASONS]))
        if repo_obs is not None:
            got = repo_obs.get
            rows.append((SOURCE_REPO_TABLES, None, int(got["g0_kept"]), *[int(got[f"g0_{r}"]) for r in REJECT_REASONS]))
        check_unreadable(rows, cfg.max_unreadable_fraction)

    version = write_jsonl(assemble_corpus(cat, repo, spark, cfg), output, check_outcomes)
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    corpus = read_corpus_jsonl(spark, version)
    return BuildResult(output, version, corpus, report, corpus_counts(corpus, langs, repo_tables is not None))
