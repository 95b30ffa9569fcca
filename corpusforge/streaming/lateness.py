"""Tell late rows of an arriving catalog from those that count.

Rows land in deliveries.  A row is late when its event lies more than the
allowed lateness before the latest event of all earlier deliveries.  So the
only state is one small row per delivery: the latest event in it.  Late rows are kept in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
_LANDINGS = "landed_at timestamp_ntz, latest timestamp_ntz, batch_id long"
_COUNTS = "visit_day date, n_counted long, n_late long, batch_id long"


def start_lateness_report(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    schema: T.StructType,
    allowed_days: int = 7,
    available_now: bool = True,
) -> StreamingQuery:
    """Judge the rows (``landed_at``, ``visit_date`` and others) of the Parquet files that arrive below ``source``.

    Deliveries must arrive in the order of ``landed_at``; one delivery may have many
    files, and a micro-batch takes all deliveries that have arrived.  Each
    batch writes its own folders below ``output`` and replaces them when it is
    repeated after a stop, so every row is counted once.
    """
    root = output.rstrip("/")

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("landed_at", "visit_date")})
        landings = f"{root}/landings"
        own = rows.groupBy("landed_at").agg(F.max("visit_date").alias("latest"))
        own.write.mode("overwrite").parquet(f"{landings}/{BATCH_COLUMN}={batch_id}")
        # One row per delivery so far; a repeated batch must not see later ones.
        known = session.read.schema(_LANDINGS).parquet(landings).where(F.col(BATCH_COLUMN) <= batch_id)
        earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        before = (
            known.groupBy("landed_at")
            .agg(F.max("latest").alias("latest"))
            .select(F.col("landed_at").alias("_landed_at"), F.max("latest").over(earlier).alias("_latest"))
        )
        limit = F.col("_latest") - F.expr(f"interval {int(allowed_days)} days")
        judged = rows.join(F.broadcast(before), F.col("landed_at") == F.col("_landed_at"), "left").withColumn(
            "_late", F.coalesce(F.col("visit_date") < limit, F.lit(False))
        )
        late = judged.where("_late").select(*batch.columns)
        late.write.mode("overwrite").parquet(f"{root}/late/{BATCH_COLUMN}={batch_id}")
        counts = judged.groupBy(F.to_date("visit_date").alias("visit_day")).agg(
            F.count_if(~F.col("_late")).alias("n_counted"), F.count_if("_late").alias("n_late")
        )
        counts.write.mode("overwrite").parquet(f"{root}/counts/{BATCH_COLUMN}={batch_id}")

    writer = (
        spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source)
        .writeStream.foreachBatch(judge)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_lateness(spark: SparkSession, output: str) -> DataFrame:
    """Rows per ``visit_day`` that were on time (``n_counted``) and late (``n_late``)."""
    counts = spark.read.schema(_COUNTS).parquet(f"{output.rstrip('/')}/counts")
    return counts.groupBy("visit_day").agg(F.sum("n_counted").alias("n_counted"), F.sum("n_late").alias("n_late"))


def read_late_rows(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """Every late row, as it arrived."""
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(with_batch).parquet(f"{output.rstrip('/')}/late").drop(BATCH_COLUMN)
