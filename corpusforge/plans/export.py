"""Export catalog files per requested language, one JSONL output per language.

Unlike the corpus build there is no extension test and no ``source`` column;
each row keeps the language it was requested under so that the outputs can
be written side by side.  Only the requested languages' outputs are replaced,
and a requested language without rows is left with an empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusforge.config import DEFAULT_EXPORT_LANGUAGES, CorpusConfig, language_list
from corpusforge.operators.catalog import catalog_outcomes, project_catalog, scan_catalog
from corpusforge.schema import CATALOG_COLUMNS, REJECT_REASONS
from corpusforge.sources.jsonl import read_jsonl_partitioned, write_jsonl_partitioned
from corpusforge.sources.objects import ObjectStore

EXPORT_SCHEMA = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("licenses", T.ArrayType(T.StringType())),
    T.StructField("license_type", T.StringType()),
    T.StructField("host_url", T.StringType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("extension", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("revision_id", T.StringType()),
    T.StructField("commit_date", T.StringType()),
    T.StructField("num_tokens", T.LongType()),
    T.StructField("requested_language", T.StringType()),
])


def export_tagged(catalog_rows: DataFrame, blob_store: DataFrame | ObjectStore, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Scanned rows with their export outcome: no extension test, then the gate."""
    return catalog_outcomes(
        catalog_rows, blob_store, cfg.limits, allow_lists=None, object_partitions=cfg.object_partitions,
        wanted_bits=cfg.wanted_bits,
    )


def export_rows(catalog: DataFrame, blob_store: DataFrame | ObjectStore, languages: Iterable[str] = DEFAULT_EXPORT_LANGUAGES,
                cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Export records of the requested languages, tagged ``requested_language``.

    A catalog that already carries ``requested_language`` is taken as scanned.
    """
    rows = catalog if "requested_language" in catalog.columns else scan_catalog(catalog, languages)
    kept = export_tagged(rows, blob_store, cfg).where(F.col("reject_reason").isNull())
    return project_catalog(kept).select(*EXPORT_SCHEMA.fieldNames())


@dataclass
class ExportResult:
    """The export location, its rows read back and the rows written per language."""

    root: str
    rows: DataFrame
    counts: dict


def export_languages(
    spark: SparkSession,
    catalog: DataFrame,
    blob_store: DataFrame | ObjectStore,
    root: str,
    languages: Iterable[str] = DEFAULT_EXPORT_LANGUAGES,
    cfg: CorpusConfig = CorpusConfig(),
) -> ExportResult:
    """Write each requested language's export records to its own JSONL output under ``root``."""
    langs = language_list(languages)
    rows = export_rows(catalog, blob_store, langs, cfg)
    counts = write_jsonl_partitioned(rows, root, "requested_language", langs)
    back = read_jsonl_partitioned(spark, root, EXPORT_SCHEMA, "requested_language")
    back = back.where(F.col("requested_language").isin(list(dict.fromkeys(langs)))).select(*EXPORT_SCHEMA.fieldNames())
    return ExportResult(root, back, counts)


def export_report(catalog: DataFrame, blob_store: DataFrame | ObjectStore, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """What the export keeps and drops for every catalog language, in one pass.

    Each language counts its rows, the unreadable ones and the first failing
    gate test; the outcomes sum to the row count.
    """
    rows = scan_all_languages(catalog)
    tagged = export_tagged(rows, blob_store, cfg)
    reasons = [r for r in REJECT_REASONS if r != "bad_extension"]
    return tagged.groupBy("language").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        *[F.count_if(F.col("reject_reason") == F.lit(r)).cast("bigint").alias(r) for r in reasons],
        F.count_if(F.col("reject_reason").isNull()).cast("bigint").alias("kept"),
    )


def scan_all_languages(catalog: DataFrame) -> DataFrame:
    """Every catalog row, requested under its own language."""
    return catalog.select(*CATALOG_COLUMNS).withColumn("requested_language", F.col("language"))
