"""Mixing of sources to target weights by entropy balancing.

Every document gets a rate, the number of times it should appear.  Of all
rates that give each source its target number of words, the ones wanted stay
closest (in relative entropy, each word counting once) to taking everything
once, while the languages keep their shares of the corpus as far as the
sources allow.  That is a convex problem whose dual has one multiplier per
source and language; a rate is the exponential of their sum, limited to the
largest number of copies.  Newton steps on the dual run over sums per source
and language, and the rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from corpusforge.llm.text import row_key, whole_text
from corpusforge.session import checkpoint_root, ship_package

SALTS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The sources, by code point and null last, take the weights in turn and
    share the sum of all sizes.  No target exceeds ``max_copies`` times its
    source; what is over goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double")).withColumn(
        "most", (max_copies * F.col("source_size")).cast("double")
    )
    # Sources reach their limit in the order of limit to weight; before each one, the rest shares what is left.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    levelled = weighed.withColumn("level", level)
    free = F.col("level") * F.col("weight") <= F.col("most")
    common = F.max(F.when(free, F.col("level"))).over(everything)
    return levelled.withColumn("target", F.when(free, common * F.col("weight")).otherwise(F.col("most"))).select(
        "source", "source_size", "target"
    )


def _fitted(state: DataFrame, margin: str, target: str, max_copies: int, steps: int) -> DataFrame:
    """Newton steps on the multipliers of ``margin``; each is a dimension of its own, so no matrix is needed.

    What a multiplier's factor reaches grows in straight pieces, flatter with
    every rate that comes to its limit.  Starting where it would be right
    without any limit, each step ends at the solution or before it, so none is
    ever taken back, and there are at most as many as rates.
    """
    same, rate, limit = Window.partitionBy(margin), F.exp("log_rate"), F.lit(float(max_copies))
    unlimited = F.sum(F.col("words") * rate).over(same)
    start = F.when((unlimited > 0) & (F.col(target) > 0), F.ln(F.col(target) / unlimited)).otherwise(0.0)
    state = state.withColumn("log_rate", F.col("log_rate") + start)
    for _ in range(steps):
        missing = F.col(target) - F.sum(F.col("words") * F.least(rate, limit)).over(same)
        slope = F.sum(F.when(rate < limit, F.col("words") * rate).otherwise(0.0)).over(same)
        step = F.when((slope > 0) & (missing > 0), F.log1p(missing / slope)).otherwise(0.0)
        state = state.withColumn("log_rate", F.col("log_rate") + step)
    return state


def balanced_rates(cells: DataFrame, max_copies: int, tolerance: float = 1e-3, rounds: int = 10) -> DataFrame:
    """Solve the dual over one row per ``source, lang`` with ``words`` and the source's ``target``; adds ``rate``.

    Languages and sources are fitted in turns until a round changes no rate by
    ``tolerance``; where they contradict each other that may never be, so it ends
    after ``rounds``.  Then the sources are fitted until all targets hold.
    """
    language_words = F.sum("words").over(Window.partitionBy("lang"))
    state = cells.withColumn("language_target", language_words.cast("double")).withColumn("log_rate", F.lit(0.0)).checkpoint()
    rate = F.least(F.exp("log_rate"), F.lit(float(max_copies)))
    for _ in range(rounds):
        fitted = _fitted(state.withColumn("before", rate), "lang", "language_target", max_copies, 2)
        fitted, seen = _fitted(fitted, "source", "target", max_copies, 3), Observation()
        state = fitted.observe(seen, F.max(F.abs(rate - F.col("before"))).alias("change")).drop("before").checkpoint()
        if (seen.get["change"] or 0.0) < tolerance:
            break
    steps = 4
    while True:
        fitted, seen = _fitted(state, "source", "target", max_copies, steps), Observation()
        missing = F.col("target") - F.sum(F.col("words") * rate).over(Window.partitionBy("source"))
        final = fitted.withColumn("missing", missing / F.greatest("target", F.lit(1.0)))
        final = final.observe(seen, F.max("missing").alias("missing")).select("source", "lang", rate.alias("rate")).checkpoint()
        if (seen.get["missing"] or 0.0) < 1e-6:
            return final
        steps *= 2


def _copies_of_source(sizes: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Whole copies for a source's documents, one row per language and size, longest first.

    What rounding gives or takes away is carried on to the next shorter
    documents, so a source misses its target by about its shortest ones.
    """
    sizes = sizes.sort_values(["size", "lang"], ascending=[False, True], na_position="last")
    carried, copies = 0.0, []
    for size, n, rate in zip(sizes["size"], sizes["n"], sizes["rate"], strict=True):
        wanted = rate * n + (carried / size if size else 0.0)
        total = min(max(round(wanted), 0), max_copies * n)
        carried += (rate * n - total) * size
        copies.append(total)
    return sizes.assign(total=copies)[["source", "lang", "size", "n", "total"]]


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text, source, lang``) with the copies that the mix takes.

    Returns ``row_key, doc_id, size`` (words of the text), ``source_size,
    target`` (both of the source), ``copies`` and ``taken`` (``copies`` times
    ``size``).  Which documents get the odd copy depends on hashes of their
    id and text alone, so reruns agree.

    Null texts have size 0; null sources form the last source, null languages
    a language.  Repeated rows get the same copies.  A single source is taken
    once.  An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    ship_package(docs.sparkSession)
    key = row_key(F.col("doc_id"), F.col("text"))
    sized = (
        docs.select(
            "doc_id", "source", "lang", key.alias("row_key"),
            F.regexp_count(whole_text(F.col("text")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("size"),
        )
        .withColumn("salt", F.pmod(F.col("row_key.a"), F.lit(SALTS)))
        .checkpoint()
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies).checkpoint()

    def same_source(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    cells = sized.groupBy("source", "lang").agg(F.sum("size").alias("words"))
    cells = cells.join(targets, same_source(cells, targets)).select(cells["source"], "lang", "words", "target")
    rates = balanced_rates(cells, max_copies)

    by_salt = sized.groupBy("source", "lang", "size", "salt").agg(F.count(F.lit(1)).alias("n_salt")).checkpoint()
    sizes = by_salt.groupBy("source", "lang", "size").agg(F.sum("n_salt").alias("n"))
    rated = sizes.join(rates, same_source(sizes, rates) & sizes["lang"].eqNullSafe(rates["lang"])).select(
        sizes["source"], sizes["lang"], "size", "n", "rate"
    )
    rounded = rated.groupBy("source").applyInPandas(
        lambda sizes: _copies_of_source(sizes, max_copies), "source string, lang string, size long, n long, total long"
    )
    # A large group of equal sizes is dealt out by salt, so that ranks are only needed within one salt.
    earlier = Window.partitionBy("source", "lang", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    salted = by_salt.withColumn("earlier", F.coalesce(F.sum("n_salt").over(earlier), F.lit(0))).alias("s")
    on = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("source", "lang", "size")]
    least = F.floor(F.col("total") / F.col("n"))
    shares = salted.join(rounded.alias("r"), on).select(
        "s.source", "s.lang", "s.size", "s.salt", least.alias("least"),
        (F.col("total") - least * F.col("n") - F.col("earlier")).alias("extra"),
    )
    ranked = sized.withColumn(
        "place", F.rank().over(Window.partitionBy("source", "lang", "size", "salt").orderBy("row_key"))
    ).alias("d")
    on = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("source", "lang", "size", "salt")]
    copied = (
        ranked.join(shares.alias("s"), on)
        .withColumn("copies", (F.col("least") + (F.col("place") <= F.col("extra")).cast("int")).cast("int"))
        .select("row_key", "doc_id", F.col("d.source").alias("source"), F.col("d.size").alias("size"), "copies")
    )
    return copied.join(targets, same_source(copied, targets)).select(
        "row_key", "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_documents` says, with all their columns unchanged."""
    copies = mix_documents(docs, **settings).select("row_key", "copies").distinct()
    keyed = docs.withColumn("_row_key", row_key(F.col("doc_id"), F.col("text")))
    return (
        keyed.join(copies, F.col("_row_key") == F.col("row_key"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select(*docs.columns)
    )
