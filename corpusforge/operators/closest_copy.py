"""The repository that holds most of another one's files, such as its fork or origin.

Counting shared ids for all pairs of repositories fails on ids that very many
hold, such as that of a template or an empty file.  So only ids of few holders
bring pairs of repositories together.  Common ids are compared between the
*combinations* in which they occur: thousands of repositories that share nothing
but a template have one combination, and it takes part once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusforge.session import checkpoint_root


def _first(df: DataFrame, n: int, group: str, *order) -> DataFrame:
    """The first ``n`` rows of every group; earlier tasks already drop most others."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("_place", place).where(F.col("_place") <= n)


def closest_repo_copy(files: DataFrame, few_holders: int = 100) -> DataFrame:
    """For each repository of ``files`` (``repo_name, id``) the other one that holds most of its ids.

    Returns ``repo_name, n_ids, closest_repo, n_shared``; ties go to the smallest
    name, and a repository that shares nothing has a NULL and 0.  Repeated rows
    change nothing.  Rows with a NULL name or id are left out.

    Results are exact for every ``few_holders``.  Ids of at most so many
    holders make at most ``few_holders`` pairs per row; the others cost pairs of
    distinct combinations of common ids.  Combinations are told apart by 128
    bits of hashes.
    """
    checkpoint_root(files.sparkSession)
    held = files.select("repo_name", "id").where(F.col("repo_name").isNotNull() & F.col("id").isNotNull()).distinct()
    # Written out before the joins, so that these can deal out the holders of a common id.
    holders = held.groupBy("id").agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1).checkpoint()
    rare = held.join(holders.where(F.col("_holders") <= few_holders), "id").select("repo_name", "id")
    common = held.join(holders.where(F.col("_holders") > few_holders), "id").select("repo_name", "id")

    # Which combination of common ids every repository holds, and how many ids two combinations share.
    hashes = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("id")), F.bit_xor(F.xxhash64("id", F.lit(1))))
    combos = common.groupBy("repo_name").agg(F.to_json(hashes).alias("combo")).checkpoint()
    members = _first(combos, 2, "combo", "repo_name")
    ids = common.join(members.where(F.col("_place") == 1), "repo_name").select("combo", "id")
    overlaps = (
        ids.join(ids.withColumnRenamed("combo", "other_combo"), "id")
        .groupBy("combo", "other_combo")
        .agg(F.count(F.lit(1)).alias("n_common"))
        .checkpoint()
    )

    # Best partners by common ids alone: of two per combination, one at least is another repository.
    partners = overlaps.join(members.select(F.col("combo").alias("other_combo"), F.col("repo_name").alias("other")), "other_combo")
    best = _first(partners, 2, "combo", F.desc("n_common"), "other").checkpoint()
    by_common = combos.join(best, "combo").select("repo_name", "other", F.col("n_common").alias("n_shared"))

    # Partners by rare ids, with the common ones that they share too.
    pairs = (
        rare.join(rare.withColumnRenamed("repo_name", "other"), "id")
        .where(F.col("repo_name") != F.col("other"))
        .groupBy("repo_name", "other")
        .agg(F.count(F.lit(1)).alias("n_rare"))
        .join(combos, "repo_name", "left")
        .join(combos.select(F.col("repo_name").alias("other"), F.col("combo").alias("other_combo")), "other", "left")
        .join(overlaps, ["combo", "other_combo"], "left")
    )
    by_rare = pairs.select("repo_name", "other", (F.col("n_rare") + F.coalesce("n_common", F.lit(0))).alias("n_shared"))

    closest = (
        by_common.where(F.col("repo_name") != F.col("other"))
        .unionByName(by_rare)
        .groupBy("repo_name")
        .agg(F.min(F.struct((-F.col("n_shared")).alias("minus"), "other")).alias("_best"))
    )
    sizes = held.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n_ids"))
    return sizes.join(closest, "repo_name", "left").select(
        "repo_name", "n_ids", F.col("_best.other").alias("closest_repo"), F.coalesce(-F.col("_best.minus"), F.lit(0)).alias("n_shared")
    )
