"""Exact similarity join of documents on word shingles, and the groups its links form.

The join is a T-occurrence search: two documents can only be similar enough
when they share at least T shingles.  Per document, the lists of documents
that hold a shingle are divided as in DivideSkip.  The longest T - 1 lists are
skipped; a partner must then occur in one of the short lists that remain.
Only those are laid out and merged, by shuffling on the shingle.  Partners
found there are finished by binary probes of the long lists, which is to say
by searching the remaining shingles in the partner's sorted set.

Three things keep hot lists from producing all their pairs.  Equal sets are
joined first and searched as one.  Lists are told apart as short and long by
counts over all documents, so shared passages fall among the long ones.  And
the members of a list are compared with one of them first: those linked to it
need no comparison with each other, since only the groups are asked for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from corpusforge.llm.shingles import shingle_sets
from corpusforge.session import checkpoint_root, ship_package

# Shingles are counted in this many cells.  A cell shared by several shingles
# only moves them back in the order, which costs time but never a link.
COUNT_CELLS = 1 << 22
_BLOCKS = 64
# Lists of up to so many documents are compared pair by pair, longer ones by way of their first member.
FEW = 8


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How common shingles are, per cell, on a fine logarithmic scale: one byte for each of ``COUNT_CELLS``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COUNT_CELLS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(cells, (shingles % np.uint64(COUNT_CELLS)).astype(np.int64), 1)
        blocks = [zlib.compress(b.tobytes(), 1) for b in np.split(cells, _BLOCKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNT_CELLS // _BLOCKS, np.uint64)
        for packed in parts["counts"]:
            total += np.frombuffer(zlib.decompress(packed), np.uint32)
        scale = np.minimum(255, 8 * np.log2(total + 1.0)).astype(np.uint8)
        return pd.DataFrame({"block": parts["block"].iloc[:1], "counts": [scale.tobytes()]})

    counted = docs.select("text").mapInArrow(count, "block int, counts binary")
    blocks = counted.groupBy("block").applyInPandas(add, "block int, counts binary").orderBy("block").collect()
    return np.frombuffer(b"".join(bytes(b.counts) for b in blocks), np.uint8) if blocks else np.zeros(COUNT_CELLS, np.uint8)


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: the size and two checksums of its shingle set, and the shingles whose lists are merged."""
    common = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, rare = [], [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                low.append(s.sum(dtype=np.uint64).astype(np.int64))
                high.append((s * (s >> np.uint64(32) | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64))
                skipped = -(-percent * len(s) // 100) - 1 if len(s) else 0
                order = np.lexsort((s, common.value[(s % np.uint64(COUNT_CELLS)).astype(np.int64)]))
                rare.append(s[order[: len(s) - skipped]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int32()), pa.array(low, pa.int64()), pa.array(high, pa.int64()),
                 pa.array(rare, pa.list_(pa.int64()))],
                ["doc_id", "n", "low", "high", "rare"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, n int, low long, high long, rare array<long>")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """T: the shingles that sets of these sizes share when they are just similar enough."""
    return F.ceil(percent * (n + m) / F.lit(100 + percent))


def _linked(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose shingle sets are similar enough."""

    @F.pandas_udf("int")
    def shared(probing: pd.Series, probed: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(probing, probed, strict=True):
            x, y = (x, y) if len(x) <= len(y) else (y, x)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            found.append(int((y[at] == x).sum()))
        return pd.Series(found, dtype="int32")

    overlap = shared("set_a", "set_b")
    return (
        pairs.join(shingles.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(shingles.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", (F.size("set_a") + F.size("set_b")).alias("sizes"), overlap.alias("overlap"))
        .where(100 * F.col("overlap") >= percent * (F.col("sizes") - F.col("overlap")))
        .select("a", "b")
    )


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` for everything in ``links`` (``a, b``); a component is named after its smallest member.

    Every round takes the smallest name among neighbours and then the name of
    that name, so chains shorten fast; it ends when no name changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = both.join(names.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near")
        )
        lower = names.join(near, "id").select("id", "component", F.least("component", "near").alias("new"))
        of_name = names.select(F.col("id").alias("new"), F.col("component").alias("next"))
        seen = Observation()
        names = (
            lower.join(of_name, "new", "left")
            .select("id", F.least("new", F.coalesce("next", "new")).alias("new"), F.col("component").alias("old"))
            .observe(seen, F.count_if(F.col("new") < F.col("old")).alias("changed"))
            .select("id", F.col("new").alias("component"))
            .checkpoint()
        )
        if not seen.get["changed"]:
            return names


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles, component_id``.

    Documents are linked when their sets of ``width``-word shingles share
    ``percent`` percent or more of their union; ``component_id`` is the
    smallest id that links reach, the own one included.

    Texts with fewer words have one shingle, the whole sequence.  Null and
    empty texts have none and stand alone.  Repeated rows are in one group.
    Rows with a null id get the group of an equal text, or null if there is
    none.  An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    signed = _signatures(docs, width, percent).checkpoint()
    alike = ["n", "low", "high"]
    classes = signed.where((F.col("n") > 0) & F.col("doc_id").isNotNull()).groupBy(*alike).agg(F.min("doc_id").alias("id"), F.first("rare").alias("rare"))
    entries = classes.select("id", "n", F.posexplode("rare").alias("at", "shingle")).repartition("shingle")

    # Of the lists with several members, the first member is the one with the fewest rarer shingles: the most typical.
    lists = (
        entries.groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("at", "n", "id")).alias("first"))
        .where(F.col("members") > 1)
    )
    shared = entries.join(lists, "shingle").checkpoint()
    few, many = shared.where(F.col("members") <= FEW), shared.where(F.col("members") > FEW)

    def enough_left(n: str, at: str, m: str, at_m: str) -> Column:
        """Whether sets of sizes ``n, m`` can share enough from these places on.

        What two sets share starts at the first shingle found in both, so a
        similar pair passes there; it may fail at shingles that follow.
        """
        return F.least(F.col(n) - F.col(at), F.col(m) - F.col(at_m)) >= _needed(F.col(n), F.col(m), percent)

    def closest(pairs: DataFrame) -> DataFrame:
        """Pairs that can share enough, each once.

        A pair's first common shingle lies in a list of few or of many
        members, so the search of either kind judges its own pairs rightly.
        """
        first = pairs.groupBy("a", "b").agg(*(F.min(c).alias(c) for c in ("n", "m", "at", "at_m")))
        return first.where(enough_left("n", "at", "m", "at_m")).select("a", "b")

    def paired(x: str, y: str) -> list[Column]:
        columns = {"a": f"{x}.id", "b": f"{y}.id", "n": f"{x}.n", "m": f"{y}.n", "at": f"{x}.at", "at_m": f"{y}.at"}
        return [F.col(c).alias(name) for name, c in columns.items()]

    in_few = few.alias("x").join(few.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id")))
    with_first = many.alias("x").where(F.col("id") != F.col("first.id"))
    candidates = (
        closest(in_few.select(*paired("x", "y"))).union(closest(with_first.select(*paired("x", "first")))).distinct().checkpoint()
    )
    ids = candidates.select(F.col("a").alias("id")).union(candidates.select("b")).union(many.select("id")).distinct()
    sets = _sets_of(docs, ids, width).checkpoint()
    links = _linked(candidates, sets, percent).checkpoint()
    groups = connected(links)

    # What is left: members of a long list that are not in the group of most of its members.
    placed = (
        many.join(groups, "id", "left")
        .withColumn("group", F.coalesce("component", "id"))
        .select("shingle", "id", "n", "at", "group")
    )
    sizes = placed.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("shingle").agg(
        F.max(F.struct("size", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("groups")
    )
    open_lists = placed.join(main.where(F.col("groups") > 1).select("shingle", "main"), "shingle")
    # A shingle that no other document of any open list has can't be shared, so it counts against its document.
    members = open_lists.select("id").distinct()
    own = (
        sets.join(members, "id", "left_semi")
        .select("id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("holders"), F.first("id").alias("id"))
        .where(F.col("holders") == 1)
        .groupBy("id")
        .agg(F.count(F.lit(1)).cast("int").alias("own"))
    )
    waiting = (
        open_lists.join(own, "id", "left")
        .withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
        .where(F.col("common") >= F.ceil(percent * F.col("n") / F.lit(100)))
        .checkpoint()
    )
    x, y = waiting.where(F.col("group") != F.col("main")).alias("x"), waiting.alias("y")
    more = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.group") != F.col("y.group"))
        & ((F.col("y.group") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
        & (F.least("x.common", "y.common") >= _needed(F.col("x.n"), F.col("y.n"), percent))
        & enough_left("x.n", "x.at", "y.n", "y.at"),
    ).select(*paired("x", "y"))
    rest = _linked(closest(more), sets, percent)
    groups = connected(links.union(rest))

    named = classes.join(groups, "id", "left").select(*alike, F.coalesce("component", "id").alias("component_id"))
    return signed.join(named, alike, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id, shingles``, sorted, of the documents that ``ids`` names."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.sort(s.view(np.int64)) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    wanted = docs.select("doc_id", "text").join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return wanted.mapInArrow(read, f"id {id_type}, shingles array<long>")


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays, once.

    Ids are taken to name one text each.  Rows with a null id are only
    compared with each other, and equal texts among them stay once.
    """
    groups = near_duplicate_groups(docs, width, percent)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)
