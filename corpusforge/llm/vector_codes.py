"""Compression of vectors to one byte per part, with assignments that later rounds mostly need not repeat.

Each vector is cut into parts, and each part is replaced by the nearest entry
of its position's codebook.  After the first full search, a part keeps its
``b`` closest entries in order, each with a lower bound of its distance, and
one outer bound for all other entries.  When the codebooks move, the bounds
shrink by as much as the entries moved.  Only entries whose bound does not
exceed the distance to the part's own entry are measured again, in whole
numbers; and only where the outer bound does not exceed it either, all of
them.  How many bounds were needed in a round decides ``b`` for the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.vectors import lists, matrix, whole_vectors
from corpusforge.session import checkpoint_root

# The share of parts that may need more bounds than are kept.
_SPARE = 0.01


class Bounds(NamedTuple):
    """For one part position of many vectors: the entries kept, the own one first, and lower bounds of distances."""

    near: np.ndarray  # vectors x b
    low: np.ndarray  # vectors x b, ascending
    outer: np.ndarray  # one per vector


def _root(squares: np.ndarray) -> np.ndarray:
    """Whole numbers not above the square roots."""
    root = np.sqrt(squares.astype(np.float64)).astype(np.int64)
    return root - (root * root > squares)


def _ordered(near: np.ndarray, low: np.ndarray, outer: np.ndarray, own: np.ndarray, b: int) -> Bounds:
    """Order entries by bound, the own one first, and keep ``b`` of them."""
    order = np.lexsort((low, near != own[:, None]))
    near, low = np.take_along_axis(near, order, 1), np.take_along_axis(low, order, 1)
    return Bounds(near[:, :b], low[:, :b], np.minimum(outer, low[:, b:].min(axis=1, initial=np.iinfo(np.int32).max)))


def search_all(parts: np.ndarray, entries: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray, Bounds]:
    """The nearest entry of every part (the smallest number of equally near ones), its squared distance, and bounds."""
    squares = np.square(parts[:, None] - entries).sum(axis=2)
    own = squares.argmin(axis=1)
    every = np.broadcast_to(np.arange(len(entries)), squares.shape)
    far = np.full(len(parts), np.iinfo(np.int32).max, np.int64)
    return own, squares.min(axis=1), _ordered(every, _root(squares), far, own, b)


def search_near(parts: np.ndarray, entries: np.ndarray, moves: np.ndarray, bounds: Bounds,
                b: int) -> tuple[np.ndarray, np.ndarray, Bounds, np.ndarray]:
    """As :func:`search_all`, from bounds that held before each entry moved by at most its number in ``moves``.

    Also returns how many of the kept bounds each part needed; one more than there are stands for a full search.
    """
    near, low, outer = bounds.near, bounds.low - moves[bounds.near], bounds.outer - moves.max()
    own = near[:, 0].copy()
    best = np.square(parts - entries[own]).sum(axis=1)
    low[:, 0] = _root(best)
    limit = low[:, 0]  # an entry with a greater bound is farther away, being at least one farther
    needed = np.ones(len(parts), np.int64)
    for i in range(1, near.shape[1]):
        at = np.flatnonzero(low[:, i] <= limit)
        entry = near[at, i]
        squares = np.square(parts[at] - entries[entry]).sum(axis=1)
        low[at, i] = _root(squares)
        better = (squares < best[at]) | ((squares == best[at]) & (entry < own[at]))
        best[at[better]], own[at[better]] = squares[better], entry[better]
        needed[at] = i + 1
    kept = _ordered(near, low, outer, own, b)
    open_parts = np.flatnonzero(outer <= limit)
    if len(open_parts):
        own[open_parts], best[open_parts], found = search_all(parts[open_parts], entries, b)
        for old, new in zip(kept, found, strict=True):
            old[open_parts] = new
        needed[open_parts] = near.shape[1] + 1
    return own, best, kept, needed


def _ceiled_moves(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """How far each entry of each codebook moved, rounded up."""
    squares = np.square(after - before).sum(axis=2)
    root = _root(squares)
    return root + (root * root < squares)


class _Search(NamedTuple):
    """One assignment of all parts; without ``before`` there are no bounds yet."""

    books: np.ndarray  # positions x entries x components
    before: np.ndarray | None
    had: int  # bounds kept so far
    b: int  # bounds to keep

    def rows(self, components: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
        """Assign all parts: entries and squared distances per position, bounds, and how many were needed."""
        positions, _, size = self.books.shape
        parts = components.reshape(-1, positions, size)
        moves = None if self.before is None else _ceiled_moves(self.before, self.books)
        found = []
        for p in range(positions):
            if moves is None:
                own, best, kept = search_all(parts[:, p], self.books[p], self.b)
                needed = np.ones(len(parts), np.int64)
            else:
                old = Bounds(*(x.reshape(len(parts), positions, self.had)[:, p] for x in (near, low)), outer[:, p])
                own, best, kept, needed = search_near(parts[:, p], self.books[p], moves[p], old, self.b)
            found.append((own, best, *kept, needed))
        return [np.stack(x, axis=1) for x in zip(*found, strict=True)]


_STATE = "components array<int>, code binary, error long, near binary, low array<int>, outer array<int>, needed binary"


def _assign(vectors: DataFrame, search: _Search, others: tuple[str, ...]) -> DataFrame:
    """The rows of ``vectors`` with their entries, errors and bounds after one assignment."""
    positions, entries, size = search.books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            components = matrix(batch.column("components"), positions * size)
            n, near, low, outer = len(components), None, None, None
            if search.before is not None:
                near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.uint8).reshape(n, -1)
                low, outer = matrix(batch.column("low"), positions * search.had), matrix(batch.column("outer"), positions)
            own, best, near, low, outer, needed = search.rows(components, near, low, outer)
            columns = [pa.array(map(bytes, own.astype(np.uint8)), pa.binary()), pa.array(best.sum(axis=1)),
                       pa.array(map(bytes, near.reshape(n, -1).astype(np.uint8)), pa.binary()), lists(low.reshape(n, -1)),
                       lists(outer), pa.array(map(bytes, needed.astype(np.uint8)), pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*others, "components")), *columns],
                [*others, "components", "code", "error", "near", "low", "outer", "needed"],
            )

    kinds = [f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others]
    return vectors.mapInArrow(assign, ", ".join([*kinds, _STATE]))


def _moved(assigned: DataFrame, books: np.ndarray) -> tuple[np.ndarray, int]:
    """The codebooks with every used entry at the floored mean of its parts, and the bounds that nearly all parts needed."""
    positions, entries, size = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One flat list of entries: those of position p start at p * entries.
        counts, sums = np.zeros(positions * entries, np.int64), np.zeros((positions * entries, size), np.int64)
        needs = np.zeros(256, np.int64)
        for batch in batches:
            code, needed = (np.frombuffer(b"".join(c.to_pylist()), np.uint8) for c in (batch.column(1), batch.column(2)))
            entry = (code.reshape(-1, positions) + np.arange(positions) * entries).ravel()
            counts += np.bincount(entry, minlength=len(counts))
            np.add.at(sums, entry, matrix(batch.column(0), positions * size).reshape(-1, size))
            needs += np.bincount(needed, minlength=256)
        used, need = np.flatnonzero(counts), np.flatnonzero(needs)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([used, -1 - need])), pa.array(np.concatenate([counts[used], needs[need]])),
             lists(np.concatenate([sums[used], np.zeros((len(need), size), np.int64)]), pa.int64())],
            ["entry", "n", "sums"],
        )

    parts = assigned.select("components", "code", "needed").mapInArrow(add, "entry long, n long, sums array<long>")
    # Decimal sums can't overflow, however many vectors there are.
    totals = parts.groupBy("entry").agg(F.sum("n"), *(F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(size)))
    moved, needs = books.copy(), {}
    for entry, n, *total in totals.collect():  # one row per entry
        if entry >= 0:
            moved[entry // entries, entry % entries] = [int(t) // n for t in total]
        else:
            needs[-1 - entry] = n
    above, b = sum(needs.values()), 0
    while above > _SPARE * sum(needs.values()):
        b += 1
        above -= needs.get(b, 0)
    return moved, b


def compress_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", others: tuple[str, ...] = ("label",),
                     positions: int = 16, entries: int = 64, rounds: int = 2, width: int = 64,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """One row per vector with its id, the columns ``others``, ``code`` and ``error``; and the codebooks.

    Components are the whole numbers ``floor(scale * x)``, and a vector has
    ``positions`` equal parts.  ``code`` is binary, one byte per part: the
    number of the nearest entry in its position's codebook, of which there are
    ``entries``, at most 256.  ``error`` sums the squared distances.  The
    codebooks (positions x entries x components) start as the parts of the
    vectors with the smallest ids; in each round every entry that is used moves
    to the floored mean of its parts.  All numbers are exact, so reruns agree.

    Left out are vectors of another length than ``width``, null ones and those
    with null, non-finite or huge components.  Repeated rows each count.  With
    fewer vectors than ``entries``, codebooks have as many entries as there are
    vectors.  An empty table gives an empty table.
    """
    checkpoint_root(rows.sparkSession)
    kept = (id_col, *others)
    vectors = whole_vectors(rows, vector_col, width, scale, *kept).checkpoint()
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), "components").limit(entries).select("components").collect()
    books = np.array([r[0] for r in first], np.int64).reshape(-1, positions, width // positions).transpose(1, 0, 2)
    if not first:
        return vectors.select(*kept, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    b = max(1, len(first) // 8)
    search = _Search(books, None, 0, b)
    assigned = _assign(vectors, search, kept).checkpoint()
    for _ in range(rounds):
        moved, needed = _moved(assigned, search.books)
        # The first search says nothing of the bounds needed later.
        b = search.b if search.before is None else max(1, min(search.b, needed))
        search = _Search(moved, search.books, search.b, b)
        assigned = _assign(assigned, search, kept).checkpoint()
    return assigned.select(*kept, "code", "error"), search.books


def number_hash(numbers: np.ndarray) -> str:
    """The lower-case SHA-256 of decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
