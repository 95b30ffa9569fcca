"""The closest other repository equals a comparison of all pairs, however common ids are."""

from __future__ import annotations

import random

import pytest

from corpusforge.operators.closest_copy import closest_repo_copy


def by_all_pairs(rows):
    held = {}
    for repo, blob in rows:
        if repo is not None and blob is not None:
            held.setdefault(repo, set()).add(blob)
    want = {}
    for repo, ids in held.items():
        n, other = min(((-len(ids & held[o]), o) for o in held if o != repo), default=(0, None))
        want[repo] = (len(ids), other if n else None, -n)
    return want


def closest(spark, rows, **settings):
    got = closest_repo_copy(spark.createDataFrame(rows, "repo_name string, id string"), **settings).collect()
    assert len(got) == len({r.repo_name for r in got})
    return {r.repo_name: (r.n_ids, r.closest_repo, r.n_shared) for r in got}


@pytest.mark.parametrize("few_holders", [1, 3, 100])
def test_random_repositories(spark, few_holders):
    draw = random.Random(few_holders)
    rows = []
    for i in range(60):
        ids = {f"t{k}" for k in range(4) if draw.random() < 0.5} | {f"b{draw.randrange(90)}" for _ in range(draw.randrange(5))}
        name = draw.choice(["a/R", "a/r", "é/r", "\U0001f600/r"]) + str(i)
        rows += [(name, blob) for blob in ids] * draw.choice([1, 1, 2])
    assert closest(spark, rows, few_holders=few_holders) == by_all_pairs(rows)


def test_odd_repositories(spark):
    assert closest(spark, []) == {}
    rows = [("", "x"), ("b", "x"), (None, "x"), ("b", None), ("alone", ""), ("c", "y")]
    assert closest(spark, rows) == by_all_pairs(rows)
    template = [(f"r{i:03}", "template") for i in range(300)]
    assert closest(spark, template) == by_all_pairs(template)
