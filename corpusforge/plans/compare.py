"""What a rebuilt corpus adds, loses and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.schema import CORPUS_COLUMNS


def compare_corpora(before: DataFrame, after: DataFrame) -> DataFrame:
    """Texts whose rows differ between two corpora: ``content, change, n_before, n_after``.

    ``change`` is ``added`` for a text that only ``after`` holds, ``lost`` for
    one that only ``before`` holds, and ``changed`` where the rows around the
    text differ, be it in one value or in how often a row is there.  The two
    counts are of all rows with the text.  NULLs are equal.

    Equal rows are counted before texts meet, so neither a row nor a text that
    is repeated very often ends up in one task.
    """
    sides = [
        df.select(*CORPUS_COLUMNS, F.lit(old).alias("_old"), F.lit(1 - old).alias("_new")) for df, old in ((before, 1), (after, 0))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy(*CORPUS_COLUMNS).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    texts = rows.groupBy("content").agg(
        F.sum("_old").alias("n_before"), F.sum("_new").alias("n_after"), F.max(F.col("_old") != F.col("_new")).alias("_differs")
    )
    change = F.when(F.col("n_before") == 0, "added").when(F.col("n_after") == 0, "lost").otherwise("changed")
    return texts.where("_differs").select("content", change.alias("change"), "n_before", "n_after")
