"""Mixes of sources and languages of any size reach their targets."""

import random
from collections import Counter, defaultdict

import pytest

from corpusforge.llm.mixing import balanced_rates, mix_documents


def targets_of(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight, the excess over the limit dealt out again until none is left."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes))}
    left, free, target = float(sum(sizes.values())), {*sizes}, {}
    while True:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        for s in over:
            target[s] = most * sizes[s]
        left, free = left - sum(target[s] for s in over), free - {*over}


def test_documents_of_contrary_languages_reach_the_targets(spark):
    # All English text lies in the one source, most French in the other.
    cells = {("a", "en"): 223, ("a", "fr"): 35, ("a", "de"): 2, ("b", "fr"): 636, ("b", "de"): 24}
    text = "w " * 50
    rows = [(s, lang, text) for (s, lang), n in cells.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, lang string, text string")
    taken, target = Counter(), {}
    for r, source in ((r, rows[r.doc_id][0]) for r in mix_documents(docs).collect()):
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert target == pytest.approx(targets_of({"a": 13_000, "b": 33_000}))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 50


def test_rates_meet_random_targets(spark):
    rng = random.Random(6)
    for _ in range(5):
        sources, languages = "abcdefg"[: rng.randrange(2, 8)], [*range(rng.randrange(1, 6))]
        cells = {(s, lang): int(10 ** rng.uniform(0, 7)) for s in sources for lang in languages if rng.random() < 0.6 or lang == 0}
        sizes = defaultdict(int)
        for (s, _), words in cells.items():
            sizes[s] += words
        target = targets_of(sizes)
        rows = [(s, str(lang), words, float(target[s])) for (s, lang), words in cells.items()]
        df = spark.createDataFrame(rows, "source string, lang string, words long, target double")
        reached = Counter()
        for r in balanced_rates(df, 3).collect():
            assert 0 <= r.rate <= 3
            reached[r.source] += r.rate * cells[r.source, int(r.lang)]
        assert dict(reached) == pytest.approx(target, rel=1e-5)
