"""Connected components of repositories linked by shared blobs.

Two repositories are linked when both hold a file with the same blob id, so
forks and vendored copies fall into one family.  The graph is bipartite
(repository -- blob) and keeps only blobs that two or more repositories
share.  Labels propagate as minimum repository names through the blobs, with
pointer jumping, until no label changes.  Every round is a pair of partially
aggregated group-bys and three equi-joins, and the labels are checkpointed
each round so the lineage stays short.  A blob held by a large share of all
rows is pre-aggregated map-side and its join partition is split by adaptive
skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from corpusforge.session import checkpoint_root


def repo_blob_components(files: DataFrame) -> DataFrame:
    """One row per repository: ``repo_name``, ``family`` (smallest member) and ``family_size``."""
    spark = files.sparkSession
    checkpoint_root(spark)
    pairs = files.select("repo_name", "id").distinct()
    labels = pairs.select("repo_name").distinct().withColumn("family", F.col("repo_name")).checkpoint()
    # A blob held by a single repository links nothing; only shared blobs carry labels.
    shared = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") >= 2)
    edges = pairs.join(shared.select("id"), "id", "left_semi").checkpoint()
    while True:
        per_blob = edges.join(labels, "repo_name").groupBy("id").agg(F.min("family").alias("blob_family"))
        per_repo = edges.join(per_blob, "id").groupBy("repo_name").agg(F.min("blob_family").alias("reached"))
        reached = F.coalesce(F.col("reached"), F.col("family"))
        spread_labels = labels.join(per_repo, "repo_name", "left").select(
            "repo_name", F.col("family").alias("previous"), F.least(F.col("family"), reached).alias("family")
        )
        # Pointer jumping: a repository also takes its family's own label, which is
        # always a repository of the same component, so long chains settle in fewer rounds.
        parents = spread_labels.select(F.col("repo_name").alias("_parent"), F.col("family").alias("_parent_family"))
        jumped = spread_labels.join(parents, F.col("family") == F.col("_parent"), "left").select(
            "repo_name", "previous", F.least(F.col("family"), F.coalesce(F.col("_parent_family"), F.col("family"))).alias("family")
        )
        step = jumped.select("repo_name", "family", (F.col("family") < F.col("previous")).alias("changed"))
        # The number of labels that moved is gathered while the round is written.
        progress = Observation("family_round")
        step = step.observe(progress, F.count_if(F.col("changed")).alias("moved")).checkpoint()
        labels = step.select("repo_name", "family")
        if progress.get["moved"] == 0:
            break
    sizes = labels.groupBy("family").agg(F.count(F.lit(1)).cast("bigint").alias("family_size"))
    return labels.join(sizes, "family").select("repo_name", "family", "family_size")
