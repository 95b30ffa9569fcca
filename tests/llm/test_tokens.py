"""Token ids and counts against direct calls of the tokenizer, on texts made up for these tests."""

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpusforge.llm.token_count import TokenCounter, token_count
from corpusforge.llm.token_files import TokenFile, from_planes, read_token_files, to_planes, write_token_files
from corpusforge.session import work_path
from corpusforge.sources.objects import open_store

SCHEMA = "doc_id long, text string, start string, ids string"
PARTS = ["a", " ", "  ", "\n", "é", "É x", "'s", "!", "12", "<|endoftext|>", " the", " ", " ", "᠎", "漢", "\x1c", "\x85", "\0"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [None, "", " ", "word " * 90_000, "z" * 3000] + ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(900)]
    rows = [(i * 7 % 1009, t, "clash", "clash") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[10], rows[10], (None, "no id", "", ""), (None, "none", "", "")]


def test_files_hold_every_document_in_order(spark, path, rows):
    tokenizer = Tokenizer.from_file(path)
    folder = work_path(spark, "ids")
    files = write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(6), folder, path).orderBy("start").collect()
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, None, *sorted(i for i, *_ in rows if i is not None)]
    texts, start = {i: t for i, t, *_ in rows}, 0
    for r in got[2:]:
        want = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(r.ids, "<u4").tolist() == want, texts[r.doc_id]
    for r in got:
        assert r.start == start
        start += len(r.ids) // 4
    assert start == sum(f.n_ids for f in files) and len(rows) == sum(f.n_documents for f in files)
    whole = b"".join(bytes(r.ids) for r in got)
    for f in files:  # any span can be read alone
        store, place = open_store(folder)
        with store.open_input_file(f"{place}/{f.file}") as opened:
            file = TokenFile(opened)
            begin, end = f.n_ids // 3, f.n_ids - 1
            assert file.ids(begin, end).tobytes() == whole[4 * (f.start + begin) : 4 * (f.start + end)]


def test_no_documents_give_no_files(spark, path):
    folder = work_path(spark, "ids")
    assert write_token_files(spark.createDataFrame([], SCHEMA), folder, path).count() == 0
    assert read_token_files(spark, folder).count() == 0


def test_planes_round_trip():
    ids = np.array([0, 1, 255, 256, 65_535, 2**32 - 1], np.uint32)
    assert (from_planes(to_planes(ids), 6) == ids).all()
    assert zlib.crc32(from_planes(to_planes(ids[:1]), 1).tobytes()) == zlib.crc32(bytes(4))


def test_counts_equal_direct_calls(spark, path, rows):
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows, SCHEMA)
    for text, n in docs.select("text", token_count(spark, F.col("text"), path, 500)).collect():
        assert n == len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    assert docs.limit(0).select(token_count(spark, F.col("text"), path)).count() == 0


def test_long_unbroken_texts_are_counted_in_seconds(path):
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    tokenizer, counter, rng = Tokenizer.from_str(definition), TokenCounter(definition), random.Random(1)
    for letters in ("abcdefgh0123456789+/", "漢字仮名交文", "ab"):
        text = "".join(rng.choices(letters, k=1_000_000))
        began = time.monotonic()
        found = counter.count([text])
        assert time.monotonic() - began < 30
        assert found == [len(tokenizer.encode(text, add_special_tokens=False).ids)]
