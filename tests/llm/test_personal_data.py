"""Identifiers of any kind are found where identifiers stand.  All secrets and numbers are made up for these tests."""

import hashlib
import random
import string

from corpusforge.llm import queries
from corpusforge.llm.personal_data import KINDS, find_personal_data


def test_recall_of_secrets_in_sure_contexts(spark):
    rng = random.Random(3)
    letters = string.ascii_letters
    kinds = [
        lambda: "".join(rng.choices(letters, k=20)), lambda: "".join(rng.choices(letters + string.digits, k=144)),
        lambda: "correct horse " + rng.choice(letters), lambda: "AKIA" + "".join(rng.choices(string.ascii_uppercase, k=16)),
        lambda: f"555 {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}", lambda: "x" + rng.choice(letters) + "!",
    ]
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(600)]
    texts = [f'Use token = "{k}" here.' for k in keys]
    planted = {}
    for i in range(60):
        secret = kinds[i % len(kinds)]()
        planted[len(texts)] = (len('Use token = "'), len('Use token = "') + len(secret))
        texts.append(f'Use token = "{secret}" here.')
    clean = [f'Chapter {i}: the title = "A day {i}" was read by {i} people, and so on = {i}.' for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans if KINDS[s.kind] == "secret"] for r in find_personal_data(docs).collect()}
    found = sum(got[i] == [span] for i, span in planted.items())
    assert found >= 0.9 * len(planted)
    assert not any(got[i] for i in range(len(texts), len(texts) + len(clean)))


def test_odd_rows_have_spans_of_their_own(spark):
    rows = [(1, "a@b.org", "x", "y"), (1, "a@b.org", "x", "y"), (None, "+49 30 1234567", "x", "y"), (2, None, "", ""), (3, "= \" : '" * 50_000, "", "")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string, kind string")).collect()
    assert sorted((str(r.doc_id), len(r.base), len(r.spans)) for r in got) == [("1", 1, 1), ("1", 1, 1), ("2", 0, 0), ("3", 0, 0), ("None", 1, 1)]


def test_counts_of_every_kind_in_any_order(spark, scratch):
    texts = {
        1: "10.0.0.1 then 10.0.0.2, a@b.org, c@d.org and 4111 1111 1111 1111", 2: "+49 30 1234567", 3: "a@b.org", 4: None,
        5: "4111-1111-1111-1111, +49 30 1234567, +49 30 7654321, 10.0.0.1",
    }
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.personal_data(spark, scratch).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 2, 1, 0), (2, 0, 0, 0, 1), (3, 1, 0, 0, 0), (4, 0, 0, 0, 0), (5, 0, 1, 1, 2)]
