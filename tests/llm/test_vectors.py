"""Clusters and codes of vectors against plain restatements, on small made-up vectors with odd rows."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from corpusforge.llm.clustering import cluster_vectors, nearest_centroids
from corpusforge.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, n string, components string"


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(7)
    centres = [[rng.gauss(0, 0.4) for _ in range(8)] for _ in range(12)]
    rows = [(i, [rng.gauss(c, 0.1) for c in rng.choice(centres)], rng.choice([1, 2, None]), "clash", "clash", "clash") for i in range(400)]
    same = rows[5]
    rows += [same, same] + [(1000 + i, same[1], 1, *same[3:]) for i in range(150)]
    odd = [None, [], [0.5] * 7, [None] * 8, [0.1] * 7 + [math.nan], [math.inf] + [0.1] * 7, [1e30] * 8]
    return rows + [(2000 + i, v, None, *same[3:]) for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame(vectors, SCHEMA).repartition(5).cache()


def whole(vectors, scale):
    """The usable vectors: id, label and whole numbers."""
    for vec_id, v, label, *_ in vectors:
        if v and len(v) == 8 and None not in v and all(abs(x) < 1e5 for x in v):
            yield vec_id, label, tuple(math.floor(float(np.float32(x)) * scale) for x in v)


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def nearest(v, points):
    return min((squared(v, p), i) for i, p in enumerate(points))


def means(points, members):
    return [tuple(sum(x) // len(m) for x in zip(*m)) if m else p for p, m in zip(points, members, strict=True)]


def settle(values, points, rounds):
    for _ in range(rounds):
        members = [[] for _ in points]
        for v in values:
            members[nearest(v, points)[1]].append(v)
        points = means(points, members)
    return points


def test_clusters_equal_plain_rounds(table, vectors):
    kept = list(whole(vectors, 1024))
    by_hash = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[2]))
    centroids = settle([v for *_, v in kept], [v for *_, v in by_hash[:6]], 4)
    found = [(i, *nearest(v, centroids)) for i, _, v in kept]
    inertia = Counter()
    for _, distance, c in found:
        inertia[c] += distance
    want = Counter((i, c, d, inertia[c], sum(inertia.values()), centroids[c]) for i, d, c in found)
    got = cluster_vectors(table, clusters=6, rounds=4, width=8).collect()
    assert Counter((*r[:5], tuple(r.centroid)) for r in got) == want


def test_walk_finds_the_smallest_of_equally_near_centroids():
    rng = np.random.default_rng(3)
    for k in (1, 2, 9):
        centroids, points = rng.integers(-2, 3, (k, 3)), rng.integers(-4, 5, (300, 3))
        squares = np.square(points[:, None] - centroids).sum(axis=2)
        cluster, best = nearest_centroids(points, centroids)
        assert (cluster == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_codes_equal_full_searches(table, vectors, rounds):
    kept = list(whole(vectors, 256))
    books = []
    for p in range(4):
        parts = [v[2 * p : 2 * p + 2] for *_, v in kept]
        books.append(settle(parts, [v[2 * p : 2 * p + 2] for *_, v in sorted(kept, key=lambda r: (r[0], r[2]))[:32]], rounds))
    want = Counter()
    for i, label, v in kept:
        found = [nearest(v[2 * p : 2 * p + 2], books[p]) for p in range(4)]
        want[i, label, bytes(e for _, e in found), sum(d for d, _ in found)] += 1
    got, final = compress_vectors(table, positions=4, entries=32, rounds=rounds, width=8)
    assert [[tuple(e) for e in book] for book in final.tolist()] == books
    assert Counter((r[0], r[1], bytes(r[2]), r[3]) for r in got.collect()) == want


def test_no_vectors_and_few(spark, table):
    assert cluster_vectors(table.limit(0), width=8).count() == 0
    assert compress_vectors(table.limit(0), positions=4, width=8)[0].count() == 0
    two = spark.createDataFrame([(1, [0.5] * 8, 1, "", "", ""), (None, [0.7] * 8, None, "", "", "")], SCHEMA)
    assert {(r.vec_id, r.distance) for r in cluster_vectors(two, width=8).collect()} == {(1, 0), (None, 0)}
    assert {(r.vec_id, r.error) for r in compress_vectors(two, positions=4, width=8)[0].collect()} == {(1, 0), (None, 0)}
