"""Publish JSONL corpus files by appending their rows to the published dataset, and take rows back out of it.

Every input is read once: its lines are checked and parsed into a staging
folder, and the dataset grows from there when nothing speaks against it.  Only
new rows are written -- the published files are never rewritten -- and nothing
is deduplicated, so publishing the same files twice holds their rows twice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusforge.functions.json_lines import BAD_LINE, line_fault
from corpusforge.plans.build import BuildResult, build_corpus
from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.session import remove_path, ship_package, work_path
from corpusforge.sources.jsonl import JSONL_SUFFIX, MAX_STRING, check_jsonl_paths
from corpusforge.sources.published import read_published, read_published_or_empty, rewrite_published, write_published


def _type_text(dt: T.DataType) -> str:
    """A type as text, without nullability."""
    return dt.simpleString()


def check_compatible(existing: T.StructType, new: T.StructType) -> None:
    """Raise ``TypeError`` when a column present in both has different types.

    Spark would otherwise widen silently (an int and a string become a
    string), which would change the published data.
    """
    old = {f.name: f.dataType for f in existing.fields}
    conflicts = [
        f"{f.name}: published {_type_text(old[f.name])}, new {_type_text(f.dataType)}"
        for f in new.fields
        if f.name in old and _type_text(old[f.name]) != _type_text(f.dataType)
    ]
    if conflicts:
        raise TypeError("conflicting column types: " + "; ".join(conflicts))


def stage_lines(lines: DataFrame, schema: T.StructType, folder: str) -> DataFrame:
    """Check and parse ``lines`` (``file_path, line``) into ``folder``; returns ``file_path, fault, row``.

    ``fault`` is as in :func:`line_fault`; a faulty line has no ``row``.
    """
    spark = lines.sparkSession
    ship_package(spark)
    checked = lines.select("file_path", "line", line_fault("line", schema).alias("fault"))
    options = {"mode": "FAILFAST", "allowSingleQuotes": "false", "maxStringLen": MAX_STRING}
    row = F.from_json(F.when(F.col("fault").isNull(), F.col("line")), schema, options)
    checked.select("file_path", "fault", row.alias("row")).write.parquet(folder)
    return spark.read.parquet(folder)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The lines of text files as ``file_path, line``."""
    return spark.read.text(list(paths)).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def _first_fault(staged: DataFrame) -> Exception | None:
    """What to raise for staged lines of which one is faulty."""
    first = staged.where(F.col("fault").isNotNull()).agg(F.min(F.struct("fault", "file_path"))).first()[0]
    if first is None:
        return None
    if first["fault"] == BAD_LINE:
        return ValueError(f"a line is not one complete JSON object: {first['file_path']}")
    return TypeError(f"a value is of another type than its column: {first['file_path']}")


def publish_corpus(spark: SparkSession, paths: Sequence[str], target: str,
                   schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """Append the rows of ``paths`` to the dataset at ``target``; returns the dataset after.

    Fails before writing anything to the dataset when a path is missing
    (``FileNotFoundError``), is not a ``.jsonl`` file or holds a line that is
    not one JSON object (``ValueError``), or a column's type or one of its
    values conflicts with the published type (``TypeError``).
    """
    checked = check_jsonl_paths(spark, paths)
    existing = read_published(spark, target)
    if existing is not None:
        check_compatible(existing.schema, schema)
    if checked:
        folder = work_path(spark, "staged-lines")
        staged = stage_lines(read_lines(spark, checked), schema, folder)
        fault = _first_fault(staged)
        if fault is None:
            write_published(staged.select("row.*"), target)
        remove_path(spark, folder)
        if fault:
            raise fault
    return read_published_or_empty(spark, target, schema)


def remove_equal_rows(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` without one equal row for each row of ``gone``; NULLs are equal, and so are a missing column and NULL.

    Rows that resemble none of ``gone`` pass without being grouped, by a hash
    of all columns.  The others are counted, and what is left of very many
    equal rows is written out by many tasks.
    """
    spark, block = rows.sparkSession, 1000
    rows, gone = (
        a.unionByName(spark.createDataFrame([], b.schema), allowMissingColumns=True) for a, b in ((rows, gone), (gone, rows))
    )
    columns = rows.columns
    key = F.xxhash64(*columns).alias("_key")
    rows, gone = rows.select("*", key), gone.select("*", key)
    keys = gone.select("_key").distinct()
    alike = rows.join(keys, "_key", "left_semi").select(*rows.columns, F.lit(1).alias("_n"))
    left = (
        alike.unionByName(gone.withColumn("_n", F.lit(-1)))
        .groupBy(*rows.columns)
        .agg(F.sum("_n").alias("_n"))
        .where(F.col("_n") > 0)
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / block))))
        .repartition("_key", "_block")
    )
    copies = F.least(F.lit(block), F.col("_n") - F.col("_block") * block).cast("int")
    repeated = left.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return rows.join(keys, "_key", "left_anti").select(*columns).unionByName(repeated.select(*columns))


def withdraw_files(spark: SparkSession, paths: Sequence[str], target: str, schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """Take the rows of ``paths`` back out of the dataset at ``target``; returns the dataset after.

    Undoes :func:`publish_corpus` and checks files as that does, before anything
    changes.  Each line removes one row equal to it, if there is one left; so a
    file that was published twice stays published once.
    """
    checked = check_jsonl_paths(spark, paths)
    existing = read_published(spark, target)
    if not checked or existing is None:
        return read_published_or_empty(spark, target, schema)
    check_compatible(existing.schema, schema)
    folder = work_path(spark, "staged-lines")
    staged = stage_lines(read_lines(spark, checked), schema, folder)
    fault = _first_fault(staged)
    if fault is None:
        rewrite_published(spark, target, lambda rows: remove_equal_rows(rows, staged.select("row.*")))
    remove_path(spark, folder)
    if fault:
        raise fault
    return read_published_or_empty(spark, target, schema)


def replace_source(spark: SparkSession, target: str, source: str, rows: DataFrame) -> DataFrame:
    """Put ``rows`` in place of all published rows whose ``source`` is ``source``; returns the dataset after.

    For a fresh build of one input, which publishing would only add to the old
    one.  No rows just remove the old ones; doing it again changes nothing.
    """
    existing = read_published(spark, target)
    if existing is not None:
        check_compatible(existing.schema, rows.schema)
    others = ~F.col("source").eqNullSafe(source)
    return rewrite_published(spark, target, lambda old: old.where(others).unionByName(rows, allowMissingColumns=True))


def build_and_publish(spark: SparkSession, output: str, target: str, *inputs, **settings) -> BuildResult:
    """Build the corpus at ``output`` and append just what this build wrote to the dataset at ``target``.

    Takes what :func:`corpusforge.plans.build.build_corpus` takes.  A build
    that fails, or is refused for too many unreadable objects, leaves the
    dataset as it was; and since the build's own version is published, output of
    another build never is.
    """
    result = build_corpus(spark, output, *inputs, **settings)
    existing = read_published(spark, target)
    if existing is not None:
        check_compatible(existing.schema, result.corpus.schema)
    write_published(result.corpus, target)
    return result


def publish_requests(requests: DataFrame, lines: DataFrame, target: str, schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """Publish the files that each request names together, all of them or none.

    ``requests`` has ``request_id`` and ``file_paths``, ``lines`` the lines of
    all files as ``file_path, line``.  Returns ``request_id, outcome, n_rows``:

    * ``missing_path`` or ``bad_suffix``, by the first path that names no file
      or else does not end in ``.jsonl``; no paths count as a missing one;
    * ``bad_line`` or ``type_conflict`` if any file has such a line, the former first;
    * ``published``, with the number of rows appended.

    A file listed twice is appended twice.  Every file is parsed once, however
    many requests name it, and the rows of all accepted requests are appended in one job.
    """
    spark = requests.sparkSession
    existing = read_published(spark, target)
    if existing is not None:
        check_compatible(existing.schema, schema)
    asked = requests.select("request_id", F.posexplode_outer("file_paths").alias("place", "file_path"))
    folder = work_path(spark, "staged-lines")
    # Files with another suffix are never parsed; that they exist is all that matters.
    is_jsonl = F.col("file_path").endswith(JSONL_SUFFIX)
    staged = stage_lines(lines.where(is_jsonl), schema, folder)
    facts = staged.groupBy("file_path").agg(F.count(F.lit(1)).alias("n_lines"), F.min("fault").alias("fault"))
    others = lines.where(~is_jsonl).select("file_path").distinct()
    files = facts.unionByName(others, allowMissingColumns=True)
    fault_of_path = F.when(F.col("known").isNull(), "missing_path").when(~is_jsonl, "bad_suffix")
    judged = (
        asked.join(files.withColumn("known", F.lit(True)), "file_path", "left")
        .withColumn("path_fault", fault_of_path)
        .groupBy("request_id")
        .agg(
            F.min(F.when(F.col("path_fault").isNotNull(), F.struct("place", "path_fault")))["path_fault"].alias("path_fault"),
            F.min("fault").alias("line_fault"),  # a bad line comes before a conflict
            F.sum("n_lines").alias("n_lines"),
        )
        .withColumn("outcome", F.coalesce("path_fault", "line_fault", F.lit("published")))
        .select("request_id", "outcome", F.when(F.col("outcome") == "published", F.col("n_lines")).otherwise(0).alias("n_rows"))
        .checkpoint()
    )
    accepted = judged.where(F.col("outcome") == "published").select("request_id")
    times = asked.join(accepted, "request_id", "left_semi").groupBy("file_path").agg(F.count(F.lit(1)).cast("int").alias("times"))
    rows = staged.join(times, "file_path").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
    write_published(rows.select("row.*"), target)
    remove_path(spark, folder)
    return judged
