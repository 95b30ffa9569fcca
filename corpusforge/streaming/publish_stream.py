"""Publish JSONL files as they arrive, each exactly once.

A folder is watched for ``.jsonl`` files.  Each micro-batch takes whole files,
checks and parses them once, appends the rows of the good ones to the dataset
under the batch's own name, and lists the faulty ones with their faults.  A
batch repeated after a stop has the same files and the same name, so nothing is
lost or doubled, wherever the job was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corpusforge.plans.publish import check_compatible, stage_lines
from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.session import remove_path, work_path
from corpusforge.sources.published import append_once, read_published

BATCH_COLUMN = "batch_id"
FAULTS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("fault", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])


def start_publish_stream(
    spark: SparkSession,
    source: str,
    target: str,
    set_aside: str,
    checkpoint: str,
    name: str = "stream",
    schema: T.StructType = CORPUS_SCHEMA,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start publishing the ``.jsonl`` files that arrive anywhere below ``source`` to the dataset at ``target``.

    Files must appear whole, as by a rename.  A file with a line that is not
    one JSON object, or with a value of another type than its column, adds no
    row; it is listed below ``set_aside`` (see :func:`read_faulty_files`) and
    the stream goes on.  Streams into one dataset need a ``name`` each.
    """
    existing = read_published(spark, target)
    if existing is not None:
        check_compatible(existing.schema, schema)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        folder = work_path(session, "staged-lines")
        staged = stage_lines(batch, schema, folder)
        files = staged.groupBy("file_path").agg(F.min("fault").alias("fault"), F.count(F.lit(1)).alias("n_lines"))
        faulty = files.where(F.col("fault").isNotNull())
        faulty.write.mode("overwrite").parquet(f"{set_aside.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        good = staged.join(faulty.select("file_path"), "file_path", "left_anti").select("row.*")
        append_once(good, target, f"{name}-{batch_id}")
        remove_path(session, folder)

    lines = (
        spark.readStream.schema("value string")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.jsonl")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .text(source)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))
    )
    writer = lines.writeStream.foreachBatch(publish_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_faulty_files(spark: SparkSession, set_aside: str) -> DataFrame:
    """The files that were set aside: ``file_path``, ``fault`` and ``n_lines``."""
    return spark.read.schema(FAULTS_SCHEMA).parquet(set_aside).drop(BATCH_COLUMN)
