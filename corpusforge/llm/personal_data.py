"""Personal data in whole texts: fixed formats first, then what stands where they stand.

Emails, IP addresses, card and phone numbers with a regular form are the
seeds.  The words and signs around them make lexical patterns.  Spark scores
patterns and the things they surround in turns: a pattern is as good as the
share of known identifiers it surrounds, a thing as good as its patterns.
Patterns that end up nearly sure mark identifiers that no format describes,
and these are seeds for further patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.text import row_key
from corpusforge.session import checkpoint_root, ship_package

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_CODE_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+-")
_CODE_END = re.compile(r"[0-9][A-Za-z0-9_/+-]*")
_HEX_KEY = re.compile(r"(?=[^0-9]*[0-9])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}")
# A sign that gives a value to the word before it, and the value: in quotes, or a number with gaps, or all up to a blank.
_GIVEN = re.compile(
    r"""[=:][ \t]*(?:(["'`])(?P<quoted>[^"'`\r\n]+)\1|(?P<bare>[0-9(][0-9 ().-]*[0-9](?![^\s,;"'`<>)\]}])|[^\s,;"'`<>()\[\]{}]+(?<![.:!?])))"""
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Work outwards from each ``@``, so long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            yield start, (done := domain.end())
        else:
            done = max(done, at + 1)
        at = text.find("@", done)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for run in _DOTTED.finditer(text):
        parts = run.group().split(".")
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            yield m.span()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every identifier with a regular form, in order."""
    finders = (_emails, _ips, _cards, _phones)
    return sorted((start, kind, end) for kind, find in enumerate(finders) for start, end in find(text))


def _codes(text: str) -> Iterator[tuple[int, int]]:
    """Unbroken codes of letters, digits and a few signs, with at least one digit."""
    done = 0
    for m in _CODE_END.finditer(text):
        start, end = m.span()
        while start > done and text[start - 1] in _CODE_SIGNS:
            start -= 1
        done = end
        yield start, end


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What may be an identifier without a regular form: values given to a word, and codes; none touches a base span.

    A value is taken whole, whatever it is made of, and codes within it are not taken again.
    """
    given = [m.span("quoted" if m["quoted"] else "bare") for m in _GIVEN.finditer(text)]
    done, spans = 0, iter([*taken, (len(text) + 1, 0, len(text) + 1)])
    span = next(spans)
    for start, negative_end in sorted({(a, -b) for a, b in (*given, *_codes(text))}):
        end = -negative_end
        if start < done:
            continue
        while span[2] <= start:
            span = next(spans)
        if span[0] >= end:
            done = end
            yield start, end


def _context(text: str, start: int, end: int) -> str | None:
    """The word before a span with the signs after it, and the sign that ends the span."""
    word_end = start
    while word_end and not (text[word_end - 1].isalnum() or text[word_end - 1] == "_"):
        word_end -= 1
    word = word_end
    while word and text[word - 1].isalpha():
        word -= 1
    if word == word_end:
        return None
    after = text[end : end + 1]
    return f"{text[word:word_end].lower()}{''.join(text[word_end:start].split())}_{'' if after.isspace() else after}"


_FOUND = pa.struct(
    [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("thing", pa.string())]
)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = base_spans(text)
            secrets = [
                (start, len(BASE_KINDS) if _HEX_KEY.fullmatch(text, start, end) else None, end)
                for start, end in _candidates(text, spans)
            ]
            found.append(
                [
                    {"kind": kind, "start": start, "end": end, "pattern": _context(text, start, end), "thing": text[start:end].lower()}
                    for start, kind, end in (*spans, *secrets)
                ]
            )
        columns = [batch.column(c) for c in ("doc_id", "row_key")] + [pa.array(found, pa.list_(_FOUND))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row_key", "found"])


def sure_patterns(seen: DataFrame, rounds: int = 3, min_things: int = 5, min_score: float = 0.8) -> DataFrame:
    """Score the graph of ``pattern`` and ``thing`` (with its ``kind``, null if unknown); returns ``pattern, kind``.

    A known thing scores 1 for its kind throughout.  A pattern scores the sum
    of its things' scores over their number plus one, so few things never
    make it sure; an unknown thing scores the mean of its patterns.  Patterns
    need ``min_things`` known things and ``min_score`` after ``rounds`` turns.
    What sure patterns surround is known from then on, and scoring starts
    again until no further pattern becomes sure.
    """
    edges = seen.where(F.col("pattern").isNotNull()).groupBy("pattern", "thing").agg(F.max("kind").alias("known")).checkpoint()
    degrees = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("things")).checkpoint()
    seeds = edges.where(F.col("known").isNotNull()).select("thing", F.col("known").alias("kind")).distinct().checkpoint()
    known, sure, n_sure = seeds, None, 0
    while True:
        given = known.select("thing", "kind", F.lit(1.0).alias("score"), F.lit(1).alias("seed"))
        unknown = edges.join(known.select("thing").distinct(), "thing", "left_anti")
        scores = given
        for _ in range(rounds):
            by_pattern = (
                edges.join(scores, "thing")
                .groupBy("pattern", "kind")
                .agg(F.sum("score").alias("total"), F.sum("seed").alias("seeds"))
                .join(degrees, "pattern")
                .select("pattern", "kind", "seeds", (F.col("total") / (F.col("things") + 1)).alias("score"))
                .checkpoint()
            )
            learnt = unknown.join(by_pattern, "pattern").groupBy("thing", "kind").agg(F.avg("score").alias("score"), F.lit(0).alias("seed"))
            scores = given.unionByName(learnt)
        found = by_pattern.where((F.col("seeds") >= min_things) & (F.col("score") >= min_score)).select("pattern", "kind")
        sure = (found if sure is None else sure.union(found).distinct()).checkpoint()
        before, n_sure = n_sure, sure.count()
        if n_sure == before:
            return sure.withColumnRenamed("kind", "learnt_kind")
        # Things of a regular form keep their own kind.
        discovered = edges.where(F.col("known").isNull()).join(sure, "pattern").select("thing", "kind")
        known = seeds.union(discovered.join(seeds.select("thing"), "thing", "left_anti")).distinct().checkpoint()


def find_personal_data(docs: DataFrame, **scoring) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with ``spans``, and ``base`` for those of a regular form.

    Both are arrays of ``start, kind, end`` ordered by place, then kind, where
    ``kind`` is a place in ``KINDS`` and offsets count code points, the end
    excluded.  Besides the base kinds, long hexadecimal keys are seeds of the
    kind ``secret``.  Spans of different kinds may overlap.

    Null and empty texts have no spans.  Repeated rows get the same spans.
    An empty table gives an empty table.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    keyed = docs.select("doc_id", F.to_json(row_key(F.col("doc_id"), F.col("text"))).alias("row_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = keyed.mapInArrow(
        _search,
        f"doc_id {id_type}, row_key string, found array<struct<kind:int,start:int,end:int,pattern:string,thing:string>>",
    ).checkpoint()
    seen = found.select("row_key", F.explode("found").alias("f")).select("row_key", "f.*")
    patterns = sure_patterns(seen, **scoring)
    new = (
        seen.where(F.col("kind").isNull())
        .join(patterns, "pattern")
        .groupBy(F.col("row_key").alias("_row_key"))
        .agg(F.collect_set(F.struct("start", F.col("learnt_kind").alias("kind"), "end")).alias("new"))
    )
    known = F.transform(F.filter("found", lambda f: f["kind"].isNotNull()), lambda f: F.struct(f["start"], f["kind"], f["end"]))
    no_spans = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.join(new, F.col("row_key") == F.col("_row_key"), "left").select(
        "doc_id",
        F.array_sort(F.filter(known, lambda s: s["kind"] < len(BASE_KINDS))).alias("base"),
        F.array_sort(F.concat(known, F.coalesce("new", no_spans))).alias("spans"),
    )
