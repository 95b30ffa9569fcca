"""Removal of lines that many documents share.

Lines are normalised, hashed and exploded; distinct documents are counted per
hash; lines over the threshold go, except in the document with the largest
id that holds them; what stays is put together again by position.  Only
hashes and ids are shuffled for the counts, and a text crosses the network
once, to meet the list of lines it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusforge.llm.text import fold_case, strip, whole_text
from corpusforge.session import checkpoint_root


def _line_hash(key: Column) -> Column:
    """128 bits of a normalised line, so that different lines never meet in practice."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(key, F.lit(1)).alias("b"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Drop the lines of ``docs`` (``doc_id, text``) that ``min_documents`` or more documents hold.

    A line's key is the line without ASCII white space at its ends and with A
    to Z lower-cased; keys under ``min_chars`` code points are never dropped.
    The document with the largest id keeps its lines.  Other columns pass
    through; ``text`` becomes the kept lines, and ``n_lines`` (before) and
    ``n_dropped`` replace columns of those names.

    A null or empty text is one empty line.  Repeated rows of one id count as
    one document and are treated alike.  Rows with a null id are left as they
    are and count for no line.  An empty table gives an empty table.
    """
    checkpoint_root(docs.sparkSession)
    lines = docs.select(
        "doc_id",
        F.explode(
            F.array_distinct(
                F.transform(
                    F.filter(
                        F.transform(F.split(fold_case(F.col("text")), "\n", -1), strip),
                        lambda key: F.length(key) >= min_chars,
                    ),
                    _line_hash,
                )
            )
        ).alias("line"),
    ).where(F.col("doc_id").isNotNull())
    shared = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_documents)
        .select("line", "keeper")
        .checkpoint()  # so that the many holders of a common line can be dealt out in the join
    )
    lost = (
        lines.join(shared, "line")
        .where(F.col("doc_id") < F.col("keeper"))
        .groupBy(F.col("doc_id").alias("_losing_id"))
        .agg(F.collect_set("line").alias("_lost_lines"))
    )
    parts = F.split(whole_text(F.col("text")), "\n", -1)
    kept = F.filter(parts, lambda x: ~F.array_contains(F.col("_lost_lines"), _line_hash(strip(fold_case(x)))))
    return (
        docs.join(lost, F.col("doc_id") == F.col("_losing_id"), "left")
        .withColumn("_kept_lines", F.when(F.col("_lost_lines").isNull(), parts).otherwise(kept))
        .withColumns(
            {
                "n_lines": F.size(parts).cast("long"),
                "n_dropped": (F.size(parts) - F.size("_kept_lines")).cast("long"),
            }
        )
        .withColumn("text", F.array_join("_kept_lines", "\n"))
        .drop("_losing_id", "_lost_lines", "_kept_lines")
    )
