"""Turn catalog rows and their stored blobs into corpus rows.

Plan: scan the requested languages, test each row's extension against the
requested language's list (before any blob is fetched), open every distinct
object once (gunzip and charset decoding in Arrow batches), gate it, and join
the outcome back to the catalog rows.  Repeated catalog rows repeat.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.config import DEFAULT_LANGUAGES, CorpusConfig
from corpusforge.operators.catalog import catalog_outcomes, normalize_catalog, project_catalog, scan_catalog
from corpusforge.sources.objects import ObjectStore
from corpusforge.sources.versions import complete_versions, write_version


def catalog_tagged(
    catalog: DataFrame,
    blob_store: DataFrame | ObjectStore,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    cfg: CorpusConfig = CorpusConfig(),
    test_extension: bool = True,
) -> DataFrame:
    """Every scanned row with its outcome (``reject_reason`` NULL when kept).

    A catalog that already carries ``requested_language`` (as read by
    :func:`corpusforge.sources.tables.read_catalog_by_language`) is taken as
    scanned.
    """
    rows = catalog if "requested_language" in catalog.columns else scan_catalog(catalog, languages)
    return catalog_outcomes(
        rows, blob_store, cfg.limits, cfg.catalog_extensions if test_extension else None,
        cfg.object_partitions, cfg.wanted_bits,
    )


def ingest_catalog(
    catalog: DataFrame,
    blob_store: DataFrame | ObjectStore,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    cfg: CorpusConfig = CorpusConfig(),
) -> DataFrame:
    """Corpus rows (``source = 'stack'``) of the requested catalog languages."""
    kept = catalog_tagged(catalog, blob_store, languages, cfg).where(F.col("reject_reason").isNull())
    return normalize_catalog(project_catalog(kept))


def ingest_in_runs(
    output: str,
    catalog: DataFrame,
    blob_store: DataFrame | ObjectStore,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    cfg: CorpusConfig = CorpusConfig(),
) -> DataFrame:
    """Ingest what can be read of a store that fails at times; call it again to add what was missed.

    The first run takes the catalog.  Every later one takes only the rows whose
    object the run before could not read whole, opens just those objects, and adds
    the rows that they give; earlier rows are never rewritten.  Once nothing
    is missing, or only objects that stay broken, further runs add nothing.
    Each run is one write to a folder of its own below ``output``, which a
    stopped run leaves unmarked, so it is simply run again.  Returns all rows
    so far, as :func:`read_runs` does.
    """
    spark = catalog.sparkSession
    runs = complete_versions(spark, output)
    rows = scan_catalog(catalog, languages) if "requested_language" not in catalog.columns else catalog
    if runs:
        rows = spark.read.parquet(runs[-1]).where("missed").select(*rows.columns)
    outcomes = catalog_tagged(rows, blob_store, languages, cfg)
    missed = F.coalesce(~F.col("unzipped"), F.lit(False))
    found = outcomes.withColumn("missed", missed).where(F.col("missed") | F.col("reject_reason").isNull())
    write_version(spark, output, found.write.parquet)
    return read_runs(spark, output)


def read_runs(spark: SparkSession, output: str) -> DataFrame:
    """The corpus rows of all complete runs of :func:`ingest_in_runs`, with the number of the ``run`` that added each."""
    runs = [
        normalize_catalog(project_catalog(spark.read.parquet(folder).where(~F.col("missed")))).withColumn("run", F.lit(n))
        for n, folder in enumerate(complete_versions(spark, output), 1)
    ]
    if not runs:
        raise FileNotFoundError(f"no run has been completed at {output}")
    return reduce(DataFrame.unionByName, runs)
