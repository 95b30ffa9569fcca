"""Results do not depend on how the work is partitioned."""

from __future__ import annotations

from conftest import data_dir, multiset
from corpusforge import jobs


def _with_partitions(spark, n, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return multiset(fn().collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_build_is_partition_independent(spark):
    root = data_dir("odd")
    few = _with_partitions(spark, 3, lambda: jobs.build_corpus(spark, root))
    many = _with_partitions(spark, 13, lambda: jobs.build_corpus(spark, root))
    assert few == many and sum(few.values()) > 0


def test_families_and_dedup_are_partition_independent(spark):
    root = data_dir("odd")
    for job in (jobs.repo_blob_components, jobs.dedup_by_blob, jobs.fork_path_ties, jobs.encoding_failure_report):
        assert _with_partitions(spark, 3, lambda: job(spark, root)) == _with_partitions(spark, 13, lambda: job(spark, root))
