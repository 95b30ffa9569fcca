"""Checks of what is in the corpus already: broken guarantees, and labels that another copy would have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.config import SOURCE_CATALOG, SOURCE_REPO_TABLES, CorpusConfig
from corpusforge.functions.licensing import NO_LICENSE, PERMISSIVE, license_type
from corpusforge.functions.paths import language_of, path_extension
from corpusforge.functions.text import line_count, whitespace_token_count
from corpusforge.plans.repo_ingest import repo_outcomes
from corpusforge.sources.tables import RepoTables


def audit_published(published: DataFrame, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Published rows that no corpus build would have made, with the names of the rules they break.

    Publishing checks only types, so hand-made files can bring in rows that
    are too long, miscounted or wrongly labelled.  Returns ``repo_name,
    file_path, source`` and ``broken``, in alphabetical order.  Rules for all rows:

    * ``lines``, ``tokens``: the text is within the limits and its tokens are counted right;
    * ``source``: it is one of the two inputs.

    Rules for rows of the repository export:

    * ``extension``, ``language``: they are those of the path;
    * ``license``: there is one at most, and the label is the one it gives;
    * ``commit``: the three commit fields are empty.

    A NULL in a column that a rule reads breaks the rule.  Repeated rows repeat.
    """
    limits, extension = cfg.limits, path_extension("file_path")
    name = F.get("licenses", F.lit(0))
    label = license_type(name, cfg.permissive_licenses, cfg.license_exact_only)
    of_repo = {
        "commit": (F.col("revision_id") == "") & (F.col("commit_date") == "") & (F.col("branch") == ""),
        "extension": F.col("file_path").isNotNull() & (F.col("extension") == extension),
        "language": F.col("file_path").isNotNull() & (F.col("language") == language_of(extension, cfg.repo_language_map())),
        "license": F.col("licenses").isNotNull() & (F.size("licenses") <= 1) & (F.col("license_type") == label),
    }
    rules = {
        **{rule: holds | ~F.coalesce(F.col("source") == SOURCE_REPO_TABLES, F.lit(False)) for rule, holds in of_repo.items()},
        "lines": line_count("content").between(limits.min_lines, limits.max_lines),
        "source": F.col("source").isin(SOURCE_CATALOG, SOURCE_REPO_TABLES),
        "tokens": (F.col("num_tokens") <= limits.max_tokens) & (F.col("num_tokens") == whitespace_token_count("content")),
    }
    broken = F.array_compact(F.array(*(F.when(~F.coalesce(holds, F.lit(False)), rule) for rule, holds in sorted(rules.items()))))
    return published.select("repo_name", "file_path", "source", broken.alias("broken")).where(F.size("broken") > 0)


def license_by_copy(tables: RepoTables, cfg: CorpusConfig = CorpusConfig()) -> DataFrame:
    """Texts in the corpus that could carry either license label, by which repository's copy is kept.

    A build keeps one file of each text, and that file's repository decides the
    label.  Returns, for texts whose holders have both labels among them, the
    kept copy's ``id, repo_name, file_path``, the number of repositories that
    hold the text, and how many of them have each label; one with license rows
    of both kinds counts in both.

    Holders are counted by partial sums, so the many repositories with one
    common text never meet in one task.
    """
    label = license_type("license", cfg.permissive_licenses, cfg.license_exact_only)
    labels = tables.licenses.groupBy("repo_name").agg(
        F.max((label == PERMISSIVE).cast("int")).alias("permissive"), F.max((label == NO_LICENSE).cast("int")).alias("without")
    )
    holders = tables.files.select("id", "repo_name").distinct().join(labels, "repo_name", "left")
    counts = (
        holders.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_holders"),
            F.sum(F.coalesce("permissive", F.lit(0))).alias("n_permissive"),
            F.sum(F.coalesce("without", F.lit(1))).alias("n_no_license"),
        )
        .where((F.col("n_permissive") > 0) & (F.col("n_no_license") > 0))
    )
    kept = repo_outcomes(tables, cfg).where(F.col("reject_reason").isNull())
    return kept.select("id", "repo_name", F.col("path").alias("file_path")).distinct().join(counts, "id")
