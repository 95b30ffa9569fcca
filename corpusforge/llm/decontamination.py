"""Benchmark passages in documents, found by meaning and confirmed word by word.

Documents and benchmark items are cut into overlapping passages and weighed
by TF-IDF over the words of the benchmark.  A randomised SVD, whose sums run
on Spark, gives a short vector for every word; a passage's vector is the sum
of its words'.  Passages that point in nearly the same direction as one of
the benchmark are candidates.  A candidate counts as a leak when the words
around it hold most of the item in order, its telling words (the answer)
included, so passages with changed, added or left out words are found too.

A short item says little about the direction of a whole passage.  Such items
are looked up by their rarest word instead, wherever it stands, and compared
with as many words around it as they have themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from corpusforge.llm.shingles import word_hashes
from corpusforge.session import checkpoint_root, ship_package

DIMENSIONS = 128
PASSAGE = 32  # words; passages start every half of it
SHORT = range(3, PASSAGE // 2 + 1)  # words of items that are also looked up by their rarest word
SLICE = 1 << 18  # words whose passages are summed at once
BLOCK = 2048  # benchmark items searched at once, which bounds all that is broadcast


class Item(NamedTuple):
    item_id: object
    words: np.ndarray


class Space(NamedTuple):
    """The words of some items, how much each tells, and their vectors; the last entry stands for all other words."""

    words: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    other: float


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The number and word hashes of every text that has words."""
    for first, hashes, bounds in word_hashes(column):
        for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if end > begin:
                yield first + i, hashes[begin:end]


def _places(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where the words stand in the sorted ``vocabulary``; its length for words it lacks."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def _sum(parts: DataFrame) -> np.ndarray:
    """The sum of the arrays in ``part``: one per task, of a size that no input changes."""

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float64) for x in group["part"])
        return pd.DataFrame({"block": group["block"].iloc[:1], "part": [total.tobytes()]})

    rows = parts.groupBy("block").applyInPandas(add, "block int, part binary").orderBy("block").collect()
    return np.concatenate([np.frombuffer(r.part, np.float64) for r in rows])


def _parts(array: np.ndarray) -> pa.RecordBatch:
    blocks = [b.tobytes() for b in np.array_split(array.ravel(), 16)]
    return pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array(blocks, pa.binary())], ["block", "part"])


def find_places(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``texts`` with ``places`` instead of ``text``: for every word its place in ``vocabulary``, as 32-bit numbers."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)
    others = [c for c in texts.columns if c != "text"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [b""] * batch.num_rows
            for row, words in _texts(batch.column("text")):
                places[row] = _places(known.value, words).astype(np.int32).tobytes()
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(places, pa.binary())], [*others, "places"])

    columns = [f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in others]
    return texts.mapInArrow(find, ", ".join([*columns, "places binary"]))


def _found_places(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The number and places of every text that has words."""
    for row, places in enumerate(column):
        if len(places := np.frombuffer(places.as_buffer(), np.int32)):
            yield row, places


def word_weights(docs: DataFrame, n_words: int) -> np.ndarray:
    """The squared inverse document frequency of each word over all of ``docs`` (``places``); the last entry is for a word never seen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, last = np.zeros(n_words + 2), np.full(n_words + 1, -1)
        for batch in batches:
            seen[-1] += batch.num_rows
            last[:] = -1
            for row, places in _found_places(batch.column(0)):
                new = places[last[places] != row]
                last[new] = row
                seen[np.unique(new)] += 1
        yield _parts(seen)

    seen = _sum(docs.select("places").mapInArrow(count, "block int, part binary"))
    seen[-2] = 0
    return (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1e-3) ** 2


def _half_passages(column: pa.Array, filler: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of many texts by half passages, filled up with ``filler``, and which of these go on in the next one.

    Longer texts are cut where two passages overlap, so that each passage comes once.
    """
    half = PASSAGE // 2
    parts, lengths, size = [], [], 0
    for _, places in _found_places(column):
        for start in range(0, max(1, len(places) - half), SLICE):
            part = places[start : start + SLICE + half]
            parts += [part, np.full(-len(part) % half, filler, np.int32)]
            lengths.append(-(-len(part) // half))
            size += len(part)
            if size >= SLICE:
                yield _joined(parts, lengths)
                parts, lengths, size = [], [], 0
    if parts:
        yield _joined(parts, lengths)


def _joined(parts: list[np.ndarray], lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    halves = np.concatenate(parts).reshape(-1, PASSAGE // 2)
    goes_on = np.ones(len(halves), bool)
    goes_on[np.cumsum(lengths) - 1] = False
    return halves, goes_on


def _sum_rows(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """For each row of ``numbers`` the sum of those rows of ``table``."""
    total = table[numbers[:, 0]]
    for column in numbers.T[1:]:
        total += table[column]
    return total


def _sum_by_word(words: np.ndarray, owners: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words``, and for each the sum of the rows of ``table`` that own it; the last row must be 0."""
    order = np.argsort(words, kind="stable")
    distinct, starts, counts = np.unique(words[order], return_index=True, return_counts=True)
    rows = -(-counts // 16)
    first = np.cumsum(rows) - rows
    numbers = np.full((rows.sum(), 16), len(table) - 1)
    numbers.ravel()[np.repeat(16 * first - starts, counts) + np.arange(len(words))] = owners[order]
    return distinct, np.add.reduceat(_sum_rows(table, numbers), first, axis=0)


def _n_passages(texts: DataFrame) -> int:
    halves = F.ceil(F.octet_length("places") / (4 * PASSAGE // 2))
    return texts.where(halves > 0).agg(F.sum(F.greatest(halves - 1, F.lit(1)))).first()[0] or 0


def fit_space(docs: DataFrame, items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, passes: int = 2) -> Space:
    """Vectors for the words of ``vocabulary`` by randomised SVD of all passages of ``docs`` and ``items`` (``places``).

    Documents weigh no more than the items in all, or the directions in which
    items differ would be lost among those of many documents.

    With A the passages by words, each pass multiplies a thin matrix by A and
    its transpose, summed over Spark's tasks; the driver only makes the
    columns orthogonal.  The strongest directions, shared by all texts of a
    language, are damped, so that passages are close for what they say.
    """
    context, n = docs.sparkSession.sparkContext, len(vocabulary)
    share = min(1.0, _n_passages(items) / max(1, _n_passages(docs)))
    basis = np.random.default_rng(7).standard_normal((n + 1, min(DIMENSIONS, n + 1)))
    for _ in range(passes):
        known = context.broadcast((weights, np.linalg.qr(basis)[0]))

        def multiply(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            weights, basis = known.value
            # Other words only make a passage longer; what fills up a half passage does not even do that.
            weighed = np.zeros((n + 2, basis.shape[1]), np.float32)
            weighed[:n] = basis[:n] * weights[:n, None]
            squares = np.append(weights**2, 0)
            product = np.zeros(basis.shape)
            for batch in batches:
                for halves, goes_on in _half_passages(batch.column(0), n + 1):
                    sums, lengths = _sum_rows(weighed, halves), squares[halves].sum(1)
                    begin = np.flatnonzero(goes_on)
                    alone = np.flatnonzero(~goes_on & ~np.append(False, goes_on[:-1]))
                    passages = (sums[begin] + sums[begin + 1]) / (lengths[begin] + lengths[begin + 1])[:, None]
                    given = np.zeros((len(halves) + 1, basis.shape[1]), np.float32)
                    given[begin] += passages
                    given[begin + 1] += passages
                    given[alone] = sums[alone] / lengths[alone, None]
                    inside = np.flatnonzero(halves.ravel() < n)
                    if len(inside):
                        words, totals = _sum_by_word(halves.ravel()[inside], inside // halves.shape[1], given)
                        product[words] += totals * weights[words, None]
            yield _parts(product)

        by_docs, by_items = (_sum(t.select("places").mapInArrow(multiply, "block int, part binary")) for t in (docs, items))
        basis = (share * by_docs + by_items).reshape(basis.shape)
    directions, strengths, _ = np.linalg.svd(basis, full_matrices=False)
    # A passage like no other has strength 1; weaker directions only tell its variants apart.
    real = strengths > 1e-6 * strengths[0]
    damped = directions[:, real] / np.sqrt(np.maximum(strengths[real], 1))
    vectors = (damped * weights[:, None]).astype(np.float32)
    vectors[n] = 0
    lengths = np.linalg.norm(vectors, axis=1)
    return Space(vocabulary, weights, vectors, lengths, float(np.median(lengths[:n][weights[:n] >= np.median(weights[:n])]) ** 2))


def _passages(places: np.ndarray, space: Space, min_length: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and vectors of a text's passages; words outside the space shorten them as much as a rare word adds.

    Passages that must be shorter than ``min_length`` are left out unseen: a
    sum is never longer than its words' lengths together.
    """
    half, n = PASSAGE // 2, len(space.words)
    starts = np.arange(0, len(places), half)
    halves = np.append(places, np.full(-len(places) % half, n, places.dtype)).reshape(-1, half)
    longest = np.add.reduceat(space.lengths[places], starts)
    others = np.add.reduceat((places == n).astype(np.float32), starts)
    if len(halves) > 1:
        longest, others = longest[:-1] + longest[1:], others[:-1] + others[1:]
    others = others * space.other + 1e-12
    # A little is allowed for rounding.
    numbers = np.flatnonzero(1.001 * longest**2 >= min_length**2 * (longest**2 + others))
    if not len(numbers):
        return numbers, space.vectors[:0]
    sums = _sum_rows(space.vectors, halves[numbers])
    if len(halves) > 1:
        sums += _sum_rows(space.vectors, halves[numbers + 1])
    return numbers, sums / np.sqrt((sums**2).sum(1) + others[numbers])[:, None]


def common_in_order(item: Sequence[int], words: Sequence[int]) -> int:
    """The length of the longest common subsequence, all of ``item`` at once as the bits of one number."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for w in words:
        hit = free & places.get(w, 0)
        free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _items(block: DataFrame) -> list[Item]:
    rows = block.select("item_id", "text").collect()
    return [Item(rows[i].item_id, words) for i, words in _texts(pa.array([r.text for r in rows], pa.string()))]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = 0.5,
    min_common: float = 0.6,
    min_telling: float = 0.5,
) -> DataFrame:
    """The documents (``doc_id, text``) that hold items of ``benchmark`` (``item_id, text``), with the items.

    Returns ``doc_id, item_id, common``, where ``common`` is the share of the
    item's words found in order.  Word counts, the SVD and the search cover
    all passages of all documents.  The benchmark is searched in blocks of
    about ``BLOCK`` items.

    Exact copies of items of three words or more are found in any text; one
    or two words are too few to tell a copy from common use.

    Null and empty texts, in either table, match nothing.  Repeated rows are
    reported once.  An empty table on either side gives an empty table.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    leaks = spark.createDataFrame([], f"doc_id {types[0]}, item_id {types[1]}, common double")
    numbered = benchmark.select("item_id", "text", F.xxhash64("item_id", "text").alias("order")).distinct()
    blocks = -(-numbered.count() // BLOCK)
    for number in range(blocks):
        block = numbered.where(F.pmod("order", F.lit(blocks)) == number)
        items = _items(block)
        if items:
            vocabulary = np.unique(np.concatenate([item.words for item in items]))
            placed = find_places(docs.select("doc_id", "text"), vocabulary).checkpoint()
            weights = word_weights(placed, len(vocabulary))
            space = fit_space(placed, find_places(block.select("text"), vocabulary), vocabulary, weights)
            leaks = leaks.union(_search(placed, items, space, leaks, (min_cosine, min_common, min_telling)))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("common").alias("common"))


def _search(
    docs: DataFrame, items: list[Item], space: Space, result: DataFrame, limits: tuple[float, float, float]
) -> DataFrame:
    """The rows of ``result`` for these items in ``docs`` (``doc_id, places``)."""
    items = [Item(item.item_id, _places(space.words, item.words)) for item in items]
    queries = [_passages(item.words, space)[1] for item in items]
    owners = np.repeat(np.arange(len(items)), [len(q) for q in queries])
    # The rarest quarter of an item's words tells most, like the answer to a question.
    telling = []
    short: dict[int, list[tuple[int, int]]] = {}  # the rarest word's place in the space: items, and where it stands in them
    for number, item in enumerate(items):
        places = item.words
        rarest = np.argsort(-space.weights[places], kind="stable")
        telling.append(item.words[rarest[: -(-len(rarest) // 4)]])
        if len(places) in SHORT:
            short.setdefault(int(places[rarest[0]]), []).append((number, int(rarest[0])))
    looked_up = np.zeros(len(space.words) + 1, bool)
    looked_up[list(short)] = True
    shared = docs.sparkSession.sparkContext.broadcast((items, telling, owners, np.concatenate(queries), space, short, looked_up))
    item_type = to_arrow_type(result.schema["item_id"].dataType)
    min_cosine, min_common, min_telling = limits

    def short_leaks(places: np.ndarray) -> Iterator[tuple[int, float]]:
        """Short items with all telling words and at most a quarter of the others changed: less would fit other questions."""
        items, telling, *_, short, looked_up = shared.value
        for at in np.flatnonzero(looked_up[places]).tolist():
            for number, offset in short[int(places[at])]:
                item = items[number].words
                n, spare = len(item), len(item) // 4
                around = places[max(0, at - offset - spare) : max(0, at - offset + n + spare)].tolist()
                if set(telling[number].tolist()).issubset(around):
                    common = common_in_order(item.tolist(), around)
                    if common >= max(n - spare, min_common * n):
                        yield number, common / n

    def leaks_of(places: np.ndarray) -> dict[int, float]:
        items, telling, owners, stacked, space, *_ = shared.value
        found: dict[int, float] = {}
        for number, common in short_leaks(places):
            found[number] = max(common, found.get(number, 0.0))
        # No passage is nearer to another than it is long itself.
        numbers, passages = _passages(places, space, max(0.0, min_cosine))
        for first in range(0, len(passages), 4096):
            at, query = np.nonzero(passages[first : first + 4096] @ stacked.T >= min_cosine)
            for passage, number in sorted({*zip(numbers[first + at].tolist(), owners[query].tolist(), strict=True)}):
                item = items[number].words
                middle = (passage + 1) * (PASSAGE // 2)
                reach = len(item) + PASSAGE // 2
                around = places[max(0, middle - reach) : middle + reach]
                if np.isin(telling[number], around).mean() >= min_telling:
                    common = common_in_order(item.tolist(), around.tolist()) / len(item)
                    if common >= min_common:
                        found[number] = max(common, found.get(number, 0.0))
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value[0]
        for batch in batches:
            found = [(row, items[n].item_id, share) for row, places in _found_places(batch.column("places")) for n, share in leaks_of(places).items()]
            rows, item_ids, common = zip(*found, strict=True) if found else ((), (), ())
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(item_ids, item_type), pa.array(common, pa.float64())], ["doc_id", "item_id", "common"]
            )

    return docs.mapInArrow(search, result.schema)


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_leaks` finds nothing, with all their columns unchanged."""
    return docs.join(find_leaks(docs, benchmark, **settings).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
