"""Quality rules whose cutoffs limit how many good documents they may reject.

Each rule compares one share (symbols, capitals, repeated words, repeated
lines) with a cutoff.  Cutoffs are picked per language on labelled documents:
a cutoff may be used only when an exact binomial test shows that it rejects
few good documents, and the tests are corrected for being many.
Everything is DataFrame work; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.text import row_key, strip, whole_text, words
from corpusforge.session import checkpoint_root

SYMBOLS = "[#*$%&|<>]"
RULES = ("symbol_share", "capital_share", "repeat_share", "dup_line_share")
# Cutoffs tried for every rule, from the loosest to the strictest.
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.05)


def _repeated_words(positions: Column) -> Column:
    """How many words three-word windows at these ascending positions cover."""
    return F.aggregate(
        F.transform(positions, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(positions, i + 1) - p, F.lit(3)))),
        F.lit(0),
        lambda total, n: total + n,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts of words, symbols and repetitions to ``docs`` (``text``).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those equal to an earlier
    one; ``n_repeat_words``, words inside three-word windows that occur twice
    or more; ``n_capitals``, letters A to Z.  A null text counts as empty and
    gives zeros.  Columns of these names are replaced.
    """
    text = whole_text(F.col("text"))
    split_up = docs.withColumns(
        {
            "_words": words(text),
            "_lines": F.filter(F.split(text, "\n", -1), lambda x: strip(x) != ""),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        }
    )
    windows = F.transform(
        F.slice(F.col("_words"), F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)),
    )
    counted = split_up.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": windows,
        }
    )
    # Most texts repeat no window; only the others are sorted to find where.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_window = counted.withColumn(
        "_sorted",
        F.when(
            repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        ).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    found = F.filter(
        F.col("_sorted"),
        lambda s, i: s["h"].eqNullSafe(F.get(F.col("_sorted"), i + 1)["h"])
        | ((i > 0) & s["h"].eqNullSafe(F.get(F.col("_sorted"), F.greatest(i - 1, F.lit(0)))["h"])),
    )
    placed = by_window.withColumn("_at", F.sort_array(F.transform(found, lambda s: s["i"])))
    return placed.withColumn("n_repeat_words", _repeated_words(F.col("_at")).cast("long")).drop(
        "_words", "_lines", "_windows", "_sorted", "_at"
    )


def _shares() -> dict[str, Column]:
    """What the rules judge, from the counts of a document; the more, the worse."""
    return {
        "symbol_share": F.least(F.lit(1.0), F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


def _binomial_tail(n: Column, k: Column, p: float) -> Column:
    """The exact probability of ``k`` or fewer hits in ``n`` trials of chance ``p``, summed in logarithms."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), (n * F.log1p(F.lit(-p))).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i * (p / (1 - p)))
        top = F.greatest(acc["total"], term)
        low = F.least(acc["total"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(low - top))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)))).otherwise(
        F.array().cast("array<bigint>")
    )
    return F.aggregate(steps, start, add, lambda acc: F.exp(acc["total"]))


def certified_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05, good_worth: float = 10.0
) -> DataFrame:
    """One row per ``lang`` and ``rule`` with the ``cutoff`` above which documents are rejected.

    ``labelled`` holds ``lang``, the rules' shares and ``quality`` (1 good, 0
    bad).  The limit on false rejections is split evenly between the rules,
    so that all together keep it.  For each language and rule the cutoffs are
    tested from the loosest on, up to the first that fails, which needs no
    correction for their number; the chance of ``error`` is divided by the
    number of languages and rules.  Of the cutoffs that passed, the one wins
    that rejects most bad documents, a good one weighing ``good_worth`` bad
    ones, and the loosest of equals.  A language with too few labels, or no
    gain from a rule, gets no row.
    """
    limit = max_false_rejection / len(RULES)
    by_lang = labelled.where(F.col("quality").isin(0, 1)).select(
        F.coalesce(F.col("lang"), F.lit("")).alias("lang"),
        "quality",
        F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("share")) for r in RULES))).alias("r"),
    )
    over = [F.count_if(F.col("r.share") > c) for c in CUTOFFS]
    counts = by_lang.groupBy("lang", F.col("r.rule").alias("rule"), "quality").agg(
        F.count(F.lit(1)).alias("n"), F.array(*over).alias("over")
    )
    good = counts.where("quality = 1").select("lang", "rule", "n", F.col("over").alias("good"))
    bad = counts.where("quality = 0").select("lang", "rule", F.col("over").alias("bad"))
    both = good.join(bad, ["lang", "rule"])
    tests = both.agg(F.count(F.lit(1)).alias("tests"))
    tested = (
        both.join(F.broadcast(tests))
        .select(
            "lang", "rule", "n", "tests", "good", "bad", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("step", "cutoff")
        )
        .withColumns({"k": F.get("good", F.col("step")), "caught": F.get("bad", F.col("step"))})
        # More hits than the limit expects can't pass, so their long sums are left out.
        .withColumn(
            "fails",
            F.when(F.col("k") > F.col("n") * limit, True).otherwise(
                _binomial_tail(F.col("n"), F.col("k"), limit) > error / F.col("tests")
            ),
        )
    )
    gain = F.col("caught") - good_worth * F.col("k")
    runs = tested.groupBy("lang", "rule").agg(
        F.min(F.when(F.col("fails"), F.col("step"))).alias("failed_at"),
        F.collect_list(F.struct("step", "cutoff", gain.alias("gain"))).alias("tried"),
    )
    passed = F.filter(
        F.col("tried"), lambda t: (t["step"] < F.coalesce(F.col("failed_at"), F.lit(len(CUTOFFS)))) & (t["gain"] > 0)
    )
    best = F.array_max(F.transform(passed, lambda t: F.struct(t["gain"], -t["step"], t["cutoff"].alias("cutoff"))))
    return runs.select("lang", "rule", best["cutoff"].alias("cutoff")).where(F.col("cutoff").isNotNull())


def judge_quality(
    docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, max_false_rejection: float = 0.05
) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, lang``): its counts, ``base_failed``, ``kept`` and ``row_key``.

    A document fails the base rules with fewer than ``min_words`` words or
    more than ``max_repeat_percent`` percent of words in repeated windows.
    The others are kept unless a share exceeds its language's cutoff, picked
    on the documents that ``labels`` (``doc_id, quality``) names.

    A null text counts as empty and fails.  Null languages share cutoffs
    with the empty one.  Repeated rows are all judged, alike.  Without
    labels, only the base rules reject.  No documents give no rows.
    """
    checkpoint_root(docs.sparkSession)
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = (
        text_statistics(docs.select("doc_id", "lang", "text"))
        .select("doc_id", "lang", row_key(F.col("doc_id"), F.col("text")).alias("row_key"),
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")
        .withColumns({"base_failed": base_failed, **_shares()})
        .checkpoint()
    )
    known = labels.select("doc_id", "quality").distinct()
    # Documents the base rules reject anyway say nothing about the cutoffs.
    cutoffs = certified_cutoffs(judged.where(~F.col("base_failed")).join(known, "doc_id"), max_false_rejection)
    by_lang = cutoffs.groupBy(F.col("lang").alias("_lang")).agg(
        *(F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"_{r}") for r in RULES)
    )
    rejected = F.lit(False)
    for r in RULES:
        rejected = rejected | F.coalesce(F.col(r) > F.col(f"_{r}"), F.lit(False))
    return (
        judged.join(by_lang, F.coalesce(F.col("lang"), F.lit("")) == F.col("_lang"), "left")
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("_lang", *(f"_{r}" for r in RULES))
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns unchanged."""
    rejected = judge_quality(docs, labels, **settings).where(~F.col("kept")).select("row_key").distinct()
    keyed = docs.withColumn("_row_key", row_key(F.col("doc_id"), F.col("text")))
    return keyed.join(rejected, F.col("_row_key") == F.col("row_key"), "left_anti").drop("_row_key")
