"""Clusters of vectors around centroids, with the nearest centroid found by the threshold algorithm.

Each dimension keeps the centroids sorted by their value there.  From a
vector's own value the lists are walked outwards, all dimensions in step, and
every centroid met for the first time is measured exactly.  A centroid not yet
met lies at least as far away in every dimension as the walk has come, so the
walk ends once the sum of those distances exceeds the best exact one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.vectors import matrix, whole_vectors
from corpusforge.session import checkpoint_root

_FAR = np.int64(1) << 29  # beyond any distance within one dimension


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid for each row of ``vectors``, and its squared distance.

    Of equally near centroids the smallest number wins.
    """
    k, width = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable")
    # One more row at either end stands for the end of the list.
    values = np.pad(np.take_along_axis(centroids, order, 0), ((1, 1), (0, 0)))
    dimension = np.arange(width)
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.full(len(vectors), k)
    met = np.zeros((len(vectors), k), bool)
    rows = np.arange(len(vectors))
    above = np.empty((len(vectors), width), np.int64)
    for d in dimension:
        above[:, d] = np.searchsorted(values[1:-1, d], vectors[:, d]) + 1
    below = above - 1
    while len(rows):
        own = vectors[rows]
        up = np.where(above <= k, values[above, dimension] - own, _FAR)
        down = np.where(below >= 1, own - values[below, dimension], _FAR)
        upwards = up <= down
        reached = order[np.where(upwards, above, below) - 1, dimension]
        new = np.zeros((len(rows), k), bool)
        new[np.arange(len(rows))[:, None], reached] = True
        new &= ~met[rows]
        met[rows] |= new
        for c in np.flatnonzero(new.any(axis=0)):
            at = np.flatnonzero(new[:, c])
            distance = np.square(own[at] - centroids[c]).sum(axis=1)
            at = rows[at]
            better = (distance < best[at]) | ((distance == best[at]) & (c < cluster[at]))
            best[at[better]], cluster[at[better]] = distance[better], c
        frontier = np.square(np.minimum(up, down)).sum(axis=1)
        open_rows = (frontier <= best[rows]) & ~met[rows].all(axis=1)
        rows, above, below = rows[open_rows], (above + upwards)[open_rows], (below - ~upwards)[open_rows]
    return cluster, best


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of every centroid's vectors; a centroid without vectors stays.

    Each task sends one row per centroid and dimension at most, and so does the sum of all.
    """
    width = centroids.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            components = matrix(batch.column(0), width)
            cluster, _ = nearest_centroids(components, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, components)
        used, places = np.flatnonzero(counts), np.arange(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(places, len(used))), pa.array(np.repeat(counts[used], width)),
             pa.array(sums[used].ravel())],
            ["cluster", "place", "n", "total"],
        )

    parts = vectors.select("components").mapInArrow(add, "cluster long, place long, n long, total long")
    moved = centroids.copy()
    # Decimal sums can't overflow, however many vectors there are.
    totals = parts.groupBy("cluster", "place").agg(F.sum("n"), F.sum(F.col("total").cast("decimal(38,0)")))
    for cluster, place, n, total in totals.collect():
        moved[cluster, place] = int(total) // n
    return moved


def cluster_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 8,
                    rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """One row per vector: its id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia``, ``centroid``.

    Components are the whole numbers ``floor(scale * x)``.  The first
    centroids are the vectors whose ids hash lowest with ``seed``.  In each
    round all vectors go to their nearest centroid, and every centroid moves
    to the floored mean of its vectors.  Inertia is the sum of distances,
    ``centroid`` an array of whole numbers.  All numbers are exact, so reruns agree.

    Left out are vectors of another length than ``width``, null ones and those
    with null, non-finite or huge components.  Repeated rows each count.  With fewer
    vectors than clusters each is a centroid.  An empty table gives an empty table.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    vectors = whole_vectors(rows, vector_col, width, scale, id_col).checkpoint()
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first = vectors.orderBy(hashed.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([r["components"] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        before, centroids = centroids, _moved(vectors, centroids)
        if (before == centroids).all():  # no later round can change anything
            break

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(matrix(batch.column(1), width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], [id_col, "cluster", "distance"]
            )

    id_type = vectors.schema[id_col].dataType.simpleString()
    assigned = vectors.mapInArrow(assign, f"`{id_col}` {id_type}, cluster int, distance long").checkpoint()
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), [int(v) for v in centroid]) for c, centroid in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    # One row per centroid.
    return assigned.join(F.broadcast(facts), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid")
