"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots.  A small map says which shard
each slot lies in; the map is stored in versions, and rebalancing edits it,
so that only the records of edited slots move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusforge.llm.text import whole_text
from corpusforge.session import list_names, path_exists

SLOTS = 4096


def with_slot(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, a hash of ``doc_id``, or of the text where the id is null."""
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), F.md5(whole_text(F.col("text"))))))
    return docs.withColumn("virtual_slot", F.pmod(key, F.lit(slots)).cast("int"))


def slot_sizes(sized: DataFrame) -> dict[int, int]:
    """Bytes per slot of rows with ``virtual_slot`` and ``size``: one entry per slot at most, so safe to collect."""
    return {r[0]: r[1] for r in sized.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def first_map(shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of every slot before anything is known of their sizes."""
    return [slot % shards for slot in range(slots)]


def rebalance(slot_map: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """Edit ``slot_map`` until the shards hold nearly equal bytes, moving few slots.

    Shards above the mean give up their largest slots that fit into the
    excess, and slots of shards that no longer exist go too; each of these
    then goes to the shard that is emptiest, largest slots first.
    """
    mean = sum(sizes.values()) / shards
    held: list[list[int]] = [[] for _ in range(shards)]
    moving = []
    for slot, shard in enumerate(slot_map):
        (held[shard] if shard < shards else moving).append(slot)
    edited, loads = list(slot_map), []
    for shard, own in enumerate(held):
        load = sum(sizes.get(s, 0) for s in own)
        for slot in sorted(own, key=lambda s: (-sizes.get(s, 0), s)):
            if sizes.get(slot, 0) and load - sizes[slot] >= mean - sizes[slot] / 2:
                load -= sizes[slot]
                moving.append(slot)
        loads.append((load, shard))
    heapq.heapify(loads)
    for slot in sorted(moving, key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        edited[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return edited


def save_map(docs: DataFrame, slot_map: list[int], folder: str, version: int) -> None:
    """Store ``slot_map`` as ``version`` below ``folder``; an existing version is never overwritten."""
    rows = docs.sparkSession.createDataFrame(list(enumerate(slot_map)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(docs: DataFrame, folder: str, version: int) -> DataFrame:
    """The stored map as ``virtual_slot, shard``: as many rows as there are slots."""
    return docs.sparkSession.read.schema("virtual_slot int, shard int").parquet(f"{folder}/version={version}")


def stored_versions(spark: SparkSession, folder: str) -> tuple[int | None, int]:
    """The number of the newest map below ``folder`` that was stored whole, if any, and the next free number."""
    versions = sorted(int(n.partition("=")[2]) for n in list_names(spark, folder) if n.startswith("version="))
    whole = [v for v in versions if path_exists(spark, f"{folder}/version={v}/_SUCCESS")]
    return max(whole, default=None), max(versions, default=-1) + 1


def shard_documents(docs: DataFrame, folder: str, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Put every row of ``docs`` (``doc_id, text``) into a shard of nearly equal bytes.

    Adds ``size`` (UTF-8 bytes of the text, null counting as none, plus 1),
    ``virtual_slot`` and ``shard``, replacing columns of those names.  The
    latest map below ``folder``, or an even one stored first, is edited
    for the present sizes and number of shards and stored as the next version;
    so documents that were sharded before mostly stay where they are.  No text
    is shuffled: the bytes of each slot are summed where the rows are, and the
    map is broadcast, with one row per slot.

    Rows with one id lie in one shard, also if they repeat.  Rows with null
    ids are placed by their text.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    sized = with_slot(docs, slots).withColumn("size", F.octet_length(whole_text(F.col("text"))).cast("long") + 1)
    version, free = stored_versions(spark, folder)
    if version is None:
        version, free, before = free, free + 1, first_map(shards, slots)
        save_map(docs, before, folder, version)
    else:
        before = [shard for _, shard in sorted(load_map(docs, folder, version).collect())]
        if len(before) != slots:
            raise ValueError(f"the map in {folder} has {len(before)} slots, not {slots}")
    edited = rebalance(before, slot_sizes(sized), shards)
    if edited != before:
        version = free
        save_map(docs, edited, folder, version)
    return sized.drop("shard").join(F.broadcast(load_map(docs, folder, version)), "virtual_slot")


def number_in_shards(sharded: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``, a row's place in its shard.

    Rows are ordered within their virtual slot only; each slot then starts
    where the one before it in the shard ends, so no task sees a whole shard.
    ``sharded`` should hold narrow rows with ``row_key``, which orders them.
    """
    counts = sharded.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("virtual_slot"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("virtual_slot").orderBy("row_key")
    return (
        sharded.join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("_start") + F.row_number().over(within) - 1).cast("long"))
        .drop("_start")
    )
