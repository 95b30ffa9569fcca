"""Edge cases of each rule, on small rows built here, including odd ones."""

from __future__ import annotations

import base64
import datetime
import gzip

import pytest

from corpusforge.config import CorpusConfig, Limits, load_permissive_licenses
from corpusforge.functions.codecs import base64_text, open_blob
from corpusforge.functions.dates import iso_commit_date
from corpusforge.functions.licensing import license_list, license_type
from corpusforge.functions.paths import extension_allowed, has_suffix, language_of, path_extension
from corpusforge.functions.text import line_count, whitespace_token_count
from corpusforge.operators.gate import size_gate, with_gate
from corpusforge.operators.repo import dedup_by_blob, filter_path_suffix, filter_text_blobs
from corpusforge.session import ship_package

KEYS = load_permissive_licenses()
CFG = CorpusConfig()


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_license_keys_loaded():
    assert len(KEYS) == 274
    assert {"mit", "apache 2.0", "public domain", "zlib"} <= KEYS


def test_line_count_matches_splitlines(spark):
    texts = ["", "a", "a\n", "\n", "a\r\nb", "a\fb", "a\x85b", "a\n\n", "a\n\rb", "a b ", "\r", "x\x1cy\x1d",
             "a\x0bb", "no break at end", "trailing\r\n", None]
    got = [r[0] for r in one_col(spark, texts).select(line_count("v")).collect()]
    assert got == [None if t is None else len(t.splitlines()) for t in texts]


def test_token_count_matches_split(spark):
    texts = ["", "  ", "a b", "a b", "a　b", "a​b", "\tx\ny\x1fz  ", "a\x85b c", "w" * 5, None]
    got = [r[0] for r in one_col(spark, texts).select(whitespace_token_count("v")).collect()]
    assert got == [None if t is None else len(t.split()) for t in texts]


def test_gate_limits(spark):
    cases = {
        "nine": "w\n" * 9,
        "ten": "w\n" * 10,
        "many": "w\n" * 10_000,
        "too_many": "w\n" * 10_001,
        "blank_lines": "\n" * 10,
        "tokens_at_limit": " ".join(["w"] * 128_000) + "\n" * 10,
        "tokens_over": " ".join(["w"] * 128_001) + "\n" * 10,
        "empty": "",
        "null": None,
    }
    df = spark.createDataFrame(list(cases.items()), "name string, content string")
    got = {r["name"]: (r["reject_reason"], r["num_tokens"]) for r in with_gate(df, "content", Limits()).collect()}
    assert got["nine"][0] == "line_count"
    assert got["ten"] == (None, 10)
    assert got["many"] == (None, 10_000)
    assert got["too_many"][0] == "line_count"
    assert got["blank_lines"] == (None, 0)
    assert got["tokens_at_limit"] == (None, 128_000)
    assert got["tokens_over"][0] == "token_count"
    assert got["empty"][0] == "empty"
    assert got["null"][0] == "unreadable"
    kept = {r["name"] for r in size_gate(df, "content").collect()}
    assert kept == {"ten", "many", "blank_lines", "tokens_at_limit"}


def test_cobol_program_twice(spark):
    program = (
        "       IDENTIFICATION DIVISION.\n       PROGRAM-ID. HELLO.\n       PROCEDURE DIVISION.\n"
        "           DISPLAY 'HELLO, WORLD'.\n           STOP RUN.\n       END PROGRAM HELLO.\n"
        "      * comment line\n       EXIT.\n"
    ) * 2
    df = spark.createDataFrame([(program,)], "content string")
    row = size_gate(df).first()
    assert (row["num_lines"], row["num_tokens"]) == (16, len(program.split()))


def test_extension_of_path(spark):
    paths = ["a/B.JCL", "x.tar.gz", ".jcl", "a.b/c", "a.", "Makefile", None, "dir.v1/ÄB.PLİ"]
    got = [r[0] for r in one_col(spark, paths).select(path_extension("v")).collect()]
    assert got[:7] == ["jcl", "gz", "jcl", "b/c", "", "", ""]
    assert got[7] == "ÄB.PLİ".rsplit(".", 1)[-1].lower()


def test_language_of_extension(spark):
    exts = ["..PL1", "asm", "cpy", "", "JCL", None, "hlasm"]
    got = [r[0] for r in one_col(spark, exts).select(language_of("v", CFG.repo_language_map())).collect()]
    assert got == ["PL/I", "HLASM", "UNKNOWN", "UNKNOWN", "JCL", "UNKNOWN", "HLASM"]


def test_catalog_extension_test(spark):
    rows = [("..CBL", "COBOL"), ("rexx", "COBOL"), (None, "COBOL"), ("cbl ", "COBOL"), ("f90", "Fortran"),
            (".Exec", "REXX"), ("", "Fortran"), ("cob", "cobol")]
    df = spark.createDataFrame(rows, "extension string, requested_language string")
    got = [r[0] for r in df.select(extension_allowed("extension", "requested_language", CFG.catalog_extensions)).collect()]
    assert got == [True, False, False, False, True, True, True, True]


def test_path_suffix(spark):
    paths = ["a.jcl", "a.JCL", "ajcl", "a.asm", "x.jcl.bak", "a.b/c.pli", "b.Pli"]
    df = one_col(spark, paths)
    exact = [r[0] for r in df.select(has_suffix("v", CFG.repo_extension_list)).collect()]
    loose = [r[0] for r in df.select(has_suffix("v", CFG.repo_extension_list, ignore_case=True)).collect()]
    assert exact == [True, False, False, False, False, True, False]
    assert loose == [True, True, False, False, False, True, True]


def test_text_blob_filter(spark):
    rows = [("a", False, 1_999_999), ("b", False, 2_000_000), ("c", False, None), ("d", None, 5), ("e", True, 5)]
    df = spark.createDataFrame(rows, "id string, binary boolean, size bigint")
    assert [r["id"] for r in filter_text_blobs(df).collect()] == ["a"]


def test_dedup_then_suffix_order(spark):
    rows = [("b1", "r", "a.jcl"), ("b1", "r", "z.txt"), ("b2", "r", "a.txt"), ("b2", "r", "z.jcl"),
            ("b3", "r2", "same.jcl"), ("b3", "r1", "same.jcl"), ("b3", "r1", "same.jcl")]
    files = spark.createDataFrame(rows, "id string, repo_name string, path string")
    kept = {r["id"]: (r["repo_name"], r["path"]) for r in dedup_by_blob(files).collect()}
    assert kept == {"b1": ("r", "z.txt"), "b2": ("r", "z.jcl"), "b3": ("r1", "same.jcl")}
    survivors = {r["id"] for r in filter_path_suffix(dedup_by_blob(files)).collect()}
    assert survivors == {"b2", "b3"}


@pytest.mark.parametrize(
    "name, label",
    [("\tMIT\n", "permissive"), ("zLIB", "permissive"), ("apache2", "permissive"), ("CC-BY-4.0", "permissive"),
     ("BSD style", "permissive"), ("Limited Use", "permissive"), (" ISC ", "permissive"),
     ("gpl-3.0", "no_license"), ("CC-BY-NC-4.0", "no_license"), ("ISC License", "no_license"),
     ("The Unlicense", "no_license"), ("Simplified BSD", "no_license"), (" ", "no_license"),
     ("ＭＩＴ", "no_license"), (None, "no_license"), ("", "no_license"), ("　mit ", "permissive")],
)
def test_license_type(spark, name, label):
    row = one_col(spark, [name]).select(license_type("v", KEYS), license_type("v", KEYS, exact_only=True)).first()
    assert row[0] == label
    if row[1] == "permissive":
        assert row[0] == "permissive"


def test_license_type_exact(spark):
    names = [" MIT ", "bsd-3-clause", "Limited Use", "BSD style"]
    got = [r[0] for r in one_col(spark, names).select(license_type("v", KEYS, exact_only=True)).collect()]
    assert got == ["permissive", "permissive", "no_license", "no_license"]


def test_license_list(spark):
    got = [r[0] for r in one_col(spark, [None, "", " ", "MIT"]).select(license_list("v")).collect()]
    assert got == [[], [], [" "], ["MIT"]]


def test_base64(spark):
    vals = ["YQ==", "YQ=", "YQ", "YWJj!", "", "YR", "Y", "YWJj\n", "YW Jj", "gIGC", None,
            base64.b64encode("ÀÉ".encode("latin-1")).decode()]
    got = [r[0] for r in one_col(spark, vals).select(base64_text("v")).collect()]
    assert got == ["a", None, "a", None, "", "a", None, None, None, "\x80\x81\x82", None, "ÀÉ"]
    utf = [r[0] for r in one_col(spark, ["w6k=", "/w==", "7aCA"]).select(base64_text("v", "UTF-8")).collect()]
    assert utf == ["é", None, None]


def test_open_blob(spark):
    ship_package(spark)
    text = "IDENTIFICATION DIVISION.\n"
    rows = [
        (gzip.compress(text.encode("utf-8")), "UTF-8", text),
        (gzip.compress(text.encode("latin-1")), "iso-8859-1", text),
        (gzip.compress(text.encode("utf-16")), "UTF-16", text),
        (gzip.compress(text.encode("utf-16-le")), "utf-16", text),
        (gzip.compress("A\nB".encode("cp037")), "IBM037", "A\nB"),
        (gzip.compress(b"\xc1\x15"), "IBM037", "A\x85"),
        (gzip.compress(b"\x80abc"), "windows-1252", "€abc"),
        (gzip.compress(b"\x81"), "windows-1252", None),
        (gzip.compress(b"\xff"), "UTF-8", None),
        (gzip.compress(b"abc"), "unknown-8bit", None),
        (gzip.compress(b"abc")[:-3], "UTF-8", None),
        (b"plain bytes", "UTF-8", None),
        (gzip.compress(b""), "UTF-8", ""),
        (None, "UTF-8", None),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "payload binary, enc string")
    got = [r[0] for r in df.select(open_blob("payload", "enc").content).collect()]
    assert got == [r[2] for r in rows]


def test_commit_date(spark):
    vals = [datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 1, 0, 0, 0, 500000),
            datetime.datetime(2024, 3, 10, 2, 30), datetime.datetime(2019, 5, 6, 7, 8, 9, 123), None]
    df = spark.createDataFrame([(v,) for v in vals], "v timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(iso_commit_date("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-01T00:00:00", "2024-01-01T00:00:00.500000", "2024-03-10T02:30:00",
                   "2019-05-06T07:08:09.000123", None]


def test_repository_content_formats(spark):
    from corpusforge.operators.repo import decode_content

    df = spark.createDataFrame([("plain text\n",), ("w6k=",), (None,)], "content string")
    plain = [r["text"] for r in decode_content(df, content_format="plain").collect()]
    assert plain == ["plain text\n", "w6k=", None]
    utf8 = [(r["text"], r["ok"]) for r in decode_content(df, charset="UTF-8").collect()]
    assert utf8 == [(None, False), ("é", True), (None, False)]
    with pytest.raises(ValueError):
        decode_content(df, content_format="hex")


def test_single_language_name_is_one_language(spark):
    from corpusforge.config import language_list
    from corpusforge.operators.catalog import scan_catalog
    from corpusforge.schema import CATALOG_SCHEMA

    assert language_list("REXX") == ["REXX"] and language_list(["A", "B"]) == ["A", "B"]
    rows = spark.createDataFrame([("b", "utf-8", [], "x", "r", "/p", "REXX", "rexx", "m", "v", None)], CATALOG_SCHEMA)
    assert scan_catalog(rows, "REXX").count() == 1
