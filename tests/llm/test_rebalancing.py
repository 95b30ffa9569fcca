"""Shards that grow and change in number keep most documents where they are."""

import collections

import pytest
from pyspark.sql import functions as F

from corpusforge.llm.sharding import shard_documents
from corpusforge.session import work_path


def test_a_stored_map_is_edited_for_new_sizes_and_shards(spark):
    folder = work_path(spark, "map")
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))

    def shards_of(df, shards):
        rows = shard_documents(df, folder, shards).select("doc_id", "shard", "size").collect()
        loads = collections.Counter()
        for r in rows:
            loads[r.shard] += r["size"]
        assert len(loads) == shards and max(loads.values()) < 1.01 * min(loads.values())
        return {r.doc_id: r.shard for r in rows}

    first = shards_of(docs, 8)
    again = shards_of(docs, 8)  # next to nothing to mend
    assert sum(again[i] != s for i, s in first.items()) < 0.002 * len(first)
    grown = docs.union(docs.where("doc_id % 7 = 0").select(F.col("doc_id") + 100_000, F.repeat("text", 2)))
    second = shards_of(grown, 8)
    assert sum(second[i] != s for i, s in again.items()) < 0.05 * len(first)
    third = shards_of(grown, 9)
    assert sum(third[i] != s for i, s in second.items()) < 0.15 * len(second)
    with pytest.raises(ValueError, match="slots"):
        shard_documents(docs, folder, slots=64)
