"""Ready-made runs of the training-data operators over a folder of ``<name>.parquet`` tables.

Each function takes ``(spark, folder)`` and returns one row per row of its
table (:func:`benchmark_leaks`: per leak), with hashes and counts in place of
long texts.  The operators themselves return whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusforge.llm.clustering import cluster_vectors
from corpusforge.llm.decontamination import find_leaks
from corpusforge.llm.line_dedup import drop_shared_lines
from corpusforge.llm.mixing import mix_documents
from corpusforge.llm.near_duplicates import near_duplicate_groups
from corpusforge.llm.personal_data import BASE_KINDS, KINDS, find_personal_data
from corpusforge.llm.quality import judge_quality
from corpusforge.llm.sharding import number_in_shards, shard_documents
from corpusforge.llm.text import row_key, whole_text
from corpusforge.llm.token_count import token_count
from corpusforge.llm.token_files import read_token_files, write_token_files
from corpusforge.llm.url_filter import Rule, judge_pages
from corpusforge.llm.vector_codes import compress_vectors, number_hash
from corpusforge.session import work_path

HOST_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _byte_level_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _span_list(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per regular form, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{BASE_KINDS[kind]}")

    counts = map(count, range(len(BASE_KINDS)))
    return found.select("doc_id", *counts, F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("spans").alias("spans"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with near equal bytes in 16 shards, and its place there."""
    docs = _table(spark, folder, "documents")
    sharded = shard_documents(docs, work_path(spark, "slot-map"))
    narrow = sharded.select(
        "doc_id", "size", F.crc32(F.encode(whole_text(F.col("text")), "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "virtual_slot", row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
    )
    return number_in_shards(narrow).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that five or more share."""
    kept = drop_shared_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of sources with weights 5, 2 and 1 takes."""
    return mix_documents(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's url is allowed, by rule or by its host's trust."""
    return judge_pages(_table(spark, folder, "pages"), HOST_RULES).select("page_id", "host", "path", "rule", "verdict")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document, linked by 85 percent of common four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the quality verdict of every document."""
    judged = judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def token_counts(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """The tokens of every document by the byte-level BPE file in the folder ``TOKENIZER_DIR`` names."""
    path = tokenizer_path or _byte_level_tokenizer()
    docs = _table(spark, folder, "documents")
    return docs.select(
        "doc_id",
        F.octet_length(whole_text(F.col("text"))).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after ten rounds with eight centroids."""
    found = cluster_vectors(_table(spark, folder, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, one byte for each of 16 parts, and what it loses, also summed by label."""
    coded, codebooks = compress_vectors(_table(spark, folder, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")).checkpoint()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(number_hash(codebooks)).alias("codebooks_sha256")
    )


def tokens_in_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files; what the files hold of every document."""
    files = work_path(spark, "token-ids")
    write_token_files(_table(spark, folder, "documents"), files, tokenizer_path or _byte_level_tokenizer())
    return read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
