"""Spreading narrow inputs before heavy per-row work, and leaving out rows before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_keys(keys: DataFrame, *cols: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition work keys, or the rows they are joined with, over the configured shuffle partitions.

    The per-object work (gunzip, decoding, tokenizing) runs in the tasks that
    hold the keys.  A key list is small even when the objects behind it are
    large, and adaptive execution would coalesce its shuffle into very few
    tasks; an explicit partition count is kept as it is.  The partitioning
    on ``blob_id`` is the one a sort-merge join with the store needs anyway,
    so ``partitions`` also sets how many pieces the store is shuffled into.
    """
    n = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(n, *cols)


def keep_wanted(rows: DataFrame, wanted: DataFrame, key: str, bits: int) -> DataFrame:
    """All rows whose ``key`` is in ``wanted``, and few others, told apart where they are read.

    The wanted keys are hashed into a bitmap of ``bits`` bits, which goes to
    every executor; so a large table can leave out most of what a join would
    drop before it is shuffled.  The bitmap takes an eighth of ``bits`` in
    bytes however many keys there are, and a very common key sets its bit
    where its rows lie.  With n wanted keys, about n / ``bits`` of the unwanted rows stay.
    """
    # The bitmap functions count places from 1 and divide them into buckets.
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    marks = (
        wanted.where(F.col(key).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substr("_marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("_bucket"))
        .where(F.getbit(byte, (at % 8).cast("int")) == 1)
        .select(*rows.columns)
    )
