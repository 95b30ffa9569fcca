"""The published dataset: a Parquet table that grows by append, and changes in other ways only as a whole.

New rows are files added to the dataset's folder.  Taking rows out writes the
remaining ones as a new version below that folder, where plain readers of it do
not look; so read the dataset with the functions here, which find the latest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.session import list_names, path_exists, rename_path
from corpusforge.sources.versions import complete_versions, write_version

_VERSIONS = "_versions"


def data_folder(spark: SparkSession, target: str) -> str:
    """The folder that holds the data files of the dataset at ``target`` now."""
    if _VERSIONS not in list_names(spark, target):
        return target
    return ([target] + complete_versions(spark, f"{target.rstrip('/')}/{_VERSIONS}"))[-1]


def _holds_nothing(err: AnalysisException) -> bool:
    """Whether a read failed for want of the folder, or of any data file in it (a first append that failed)."""
    return err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_published(spark: SparkSession, target: str, schema: T.StructType = CORPUS_SCHEMA) -> DataFrame | None:
    """The published rows, or ``None`` when ``target`` holds no data files.

    Only a missing or empty location counts as "not published yet"; any other
    failure is raised, so a transient error can never make earlier rows disappear.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(data_folder(spark, target))
    except AnalysisException as err:
        if _holds_nothing(err):
            return None
        raise


def read_published_or_empty(spark: SparkSession, target: str, schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """As :func:`read_published`, with an empty frame of ``schema`` for a missing dataset."""
    df = read_published(spark, target, schema)
    return spark.createDataFrame([], schema) if df is None else df


def write_published(df: DataFrame, target: str) -> None:
    """Append rows to the dataset at ``target``, creating it when absent.

    Earlier files are never rewritten; only the new rows are written.  Task
    files become visible only when the whole job commits, so a failed append
    adds nothing.
    """
    df.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "1").parquet(
        data_folder(df.sparkSession, target)
    )


def rewrite_published(spark: SparkSession, target: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Put ``change(rows)`` in place of all rows of the dataset at ``target``; returns the dataset after.

    Readers see the old rows until all new ones are written.  A run that fails
    or is stopped leaves the dataset as it was, as does one during which
    others published rows: it raises ``RuntimeError`` and can simply run again.
    """

    def data_files() -> tuple[str, list[str]]:
        folder = data_folder(spark, target)
        return folder, [n for n in list_names(spark, folder) if not n.startswith(("_", "."))]

    before = data_files()
    rows = change(read_published_or_empty(spark, target))

    def check_unchanged() -> None:
        if data_files() != before:
            raise RuntimeError(f"rows were published while the dataset was rewritten: {target}")

    write_version(spark, f"{target.rstrip('/')}/{_VERSIONS}", rows.write.parquet, check_unchanged)
    return read_published_or_empty(spark, target)


def append_once(df: DataFrame, target: str, token: str) -> None:
    """Append rows to the dataset at ``target`` under a name, so that doing it again with that name adds nothing.

    The rows are first written to a folder below ``target`` that readers skip.
    When all are there, their files move into the dataset, one rename each.  A
    run stopped before that starts over; one stopped while files move only moves
    the rest.  The emptied folder stays as the mark of what is done.
    """
    spark = df.sparkSession
    staging = f"{target.rstrip('/')}/_append-{token}"
    if not path_exists(spark, f"{staging}/_SUCCESS"):
        df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(staging)
    folder = data_folder(spark, target).rstrip("/")
    for name in list_names(spark, staging):
        if name.startswith("part-"):
            rename_path(spark, f"{staging}/{name}", f"{folder}/{token}-{name}")
