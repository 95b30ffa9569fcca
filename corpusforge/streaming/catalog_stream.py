"""Ingest and count the file catalog as it arrives.

Catalog files land in a folder over time.  Two streaming jobs read them:

* :func:`start_catalog_ingest` turns each micro-batch into corpus rows with
  the same plan as the batch ingest (the blob store is a static lookup) and
  appends them to an output table.  Each micro-batch writes its own
  ``batch_id=<n>`` folder, replacing it if the batch is replayed after a
  restart, so the output holds every batch exactly once.
* :func:`start_catalog_counts` keeps running per-(language, visit day) row
  and byte counts.  Rows count in their own day however late they arrive: the
  state is one small row per language and day, so it is kept for good.  Each
  micro-batch appends the groups it changed; the latest version of each group
  is the current count.

Progress lives in the checkpoint folder, so a stopped job resumes where it
left off.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corpusforge.config import DEFAULT_LANGUAGES, CorpusConfig, language_list
from corpusforge.plans.catalog_ingest import ingest_catalog
from corpusforge.schema import CATALOG_COLUMNS, CORPUS_SCHEMA
from corpusforge.sources.objects import ObjectStore

BATCH_COLUMN = "batch_id"


def catalog_stream(spark: SparkSession, source: str, schema: T.StructType | None = None,
                   max_files_per_trigger: int = 1000) -> DataFrame:
    """Arriving catalog files under ``source`` (a folder or glob), oldest first."""
    if schema is None:
        schema = spark.read.parquet(source).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def _batch_path(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def start_catalog_ingest(
    spark: SparkSession,
    source: str,
    blob_store: DataFrame | ObjectStore,
    output: str,
    checkpoint: str,
    languages: Iterable[str] = DEFAULT_LANGUAGES,
    cfg: CorpusConfig = CorpusConfig(),
    schema: T.StructType | None = None,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest; every arriving catalog row is processed as in the batch ingest."""
    langs = language_list(languages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*CATALOG_COLUMNS).withColumn(
            "committer_date", F.col("committer_date").cast("timestamp_ntz")
        )
        ingest_catalog(rows, blob_store, langs, cfg).write.mode("overwrite").parquet(
            _batch_path(output, batch_id)
        )

    writer = (
        catalog_stream(spark, source, schema, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingest_output(spark: SparkSession, output: str) -> DataFrame:
    """Everything the streaming ingest has appended, without the batch column."""
    schema = T.StructType(CORPUS_SCHEMA.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(schema).parquet(output).drop(BATCH_COLUMN)


def start_catalog_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running (language, visit day) counts, which include rows of any age."""
    rows = catalog_stream(spark, source, schema, max_files_per_trigger).select(
        "language",
        F.to_date(F.col("visit_date").cast("timestamp_ntz")).alias("visit_day"),
        "length_bytes",
    )
    counts = rows.groupBy("language", "visit_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("length_bytes").alias("n_bytes")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "language",
            "visit_day",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_bytes").cast("bigint").alias("n_bytes"),
        ).write.mode("overwrite").parquet(_batch_path(output, batch_id))

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts: the latest version of each (language, visit day) group."""
    schema = T.StructType([
        T.StructField("language", T.StringType()),
        T.StructField("visit_day", T.DateType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
    ])
    versions = spark.read.schema(schema).parquet(output)
    latest = Window.partitionBy("language", "visit_day").orderBy(F.col(BATCH_COLUMN).desc())
    return (
        versions.withColumn("_v", F.row_number().over(latest))
        .where(F.col("_v") == 1)
        .select("language", "visit_day", "n_rows", "n_bytes")
    )
