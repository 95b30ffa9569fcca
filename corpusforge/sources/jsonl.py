"""JSONL files: the corpus interchange format.

Writers keep NULL fields (written as ``null``).  A corpus is written as a new
version that readers see only when it is complete, so a stopped or failed
write leaves the earlier corpus as it was.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusforge.functions.json_lines import json_object_keys_strict
from corpusforge.schema import CORPUS_SCHEMA
from corpusforge.session import list_names, path_exists, ship_package
from corpusforge.sources.versions import VERSION, complete_versions, write_version

JSONL_SUFFIX = ".jsonl"
# Spark's readers refuse texts over 20 million characters unless told otherwise.
MAX_STRING = "2147483647"

# Write options of every JSONL sink: keep NULL fields, and commit task output
# only when the job commits (the classic two-phase file committer).
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
}


def check_jsonl_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Fail before reading anything if a path is missing or is not a ``.jsonl`` file.

    A missing path raises ``FileNotFoundError``; an existing path with another
    suffix raises ``ValueError``.  Returns the paths to read, which for an output
    of :func:`write_jsonl` is that of its latest complete version.
    """
    checked = []
    for p in paths:
        if not path_exists(spark, p):
            raise FileNotFoundError(f"no such JSONL input: {p}")
        if not p.rstrip("/").endswith(JSONL_SUFFIX):
            raise ValueError(f"not a .jsonl input: {p}")
        checked.append(current_output(spark, p))
    return checked


def require_json_objects(lines: DataFrame, line_col: str = "line", where: str = "input") -> None:
    """Raise ``ValueError`` when some line is not exactly one JSON object.

    One distributed pass that stops at the first bad line it finds.
    """
    ship_package(lines.sparkSession)
    bad = lines.where(json_object_keys_strict(line_col).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"{where} holds a line that is not one complete JSON object")


def read_jsonl(spark: SparkSession, paths: Sequence[str], schema: T.StructType = CORPUS_SCHEMA,
               with_source_file: bool = False, validate: bool = True) -> DataFrame:
    """Read many JSONL files (or directories of JSONL parts) as one table.

    Paths are checked first, then (with ``validate``) every line must be
    exactly one JSON object.  Keys map to columns by name; a missing key or
    JSON null gives NULL and unknown keys are ignored.  A value of the wrong
    type fails the read.
    """
    checked = check_jsonl_paths(spark, paths)
    if not checked:
        return spark.createDataFrame([], schema)
    if validate:
        require_json_objects(spark.read.text(checked), "value", "the JSONL input")
    df = (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("allowSingleQuotes", "false")
        .option("maxStringLen", MAX_STRING)
        .json(checked)
    )
    if with_source_file:
        df = df.withColumn("file_path_in", F.input_file_name())
    return df


def parse_jsonl_lines(lines: DataFrame, schema: T.StructType = CORPUS_SCHEMA, line_col: str = "line") -> DataFrame:
    """Parse a table of JSONL lines into ``schema`` columns, failing on a bad line.

    ``lines`` keeps its other columns (such as the file and line number).
    """
    parsed = F.from_json(F.col(line_col), schema, {"mode": "FAILFAST", "allowSingleQuotes": "false", "maxStringLen": MAX_STRING})
    others = [F.col(c) for c in lines.columns if c != line_col]
    return lines.select(parsed.alias("_row"), *others).select("_row.*", *others)


def read_jsonl_lines(lines: DataFrame, paths: Sequence[str] | None = None, schema: T.StructType = CORPUS_SCHEMA,
                     path_col: str = "file_path") -> DataFrame:
    """Read JSONL files staged as a lines table ``(file_path, line_no, line)``.

    With ``paths`` the named files are checked first (each must hold lines and
    end in ``.jsonl``); without, every ``.jsonl`` file of the table is read.
    The result keeps ``file_path_in`` and ``line_no``.
    """
    if paths is not None:
        wanted = list(dict.fromkeys(paths))
        present = {
            r[0] for r in lines.where(F.col(path_col).isin(wanted)).select(path_col).distinct().collect()
        }
        for p in wanted:
            if p not in present:
                raise FileNotFoundError(f"no such JSONL input: {p}")
            if not p.endswith(JSONL_SUFFIX):
                raise ValueError(f"not a .jsonl input: {p}")
        chosen = lines.where(F.col(path_col).isin(wanted))
    else:
        chosen = lines.where(F.col(path_col).endswith(JSONL_SUFFIX))
    staged = chosen.select(F.col(path_col).alias("file_path_in"), "line_no", "line")
    require_json_objects(staged, "line", "the JSONL input")
    return parse_jsonl_lines(staged, schema)


def current_output(spark: SparkSession, path: str) -> str:
    """The folder with the JSONL parts of ``path``: of an output of :func:`write_jsonl` the latest complete version."""
    complete = complete_versions(spark, path)
    if complete:
        return complete[-1]
    if any(n.startswith(VERSION) for n in list_names(spark, path)):
        raise FileNotFoundError(f"no write has been completed at {path}")
    return path


def write_jsonl(df: DataFrame, path: str, check: Callable[[], None] | None = None) -> str:
    """Write one JSON object per row to ``path``, in place of what was there; returns the new version's folder.

    Readers find the earlier output until all rows are written and ``check``
    has raised nothing (see :mod:`corpusforge.sources.versions`).  NULL fields
    are written as ``null``; no rows still creates an empty output.
    """
    return write_version(df.sparkSession, path, lambda folder: df.write.options(**_WRITE_OPTIONS).json(folder), check)


def read_corpus_jsonl(spark: SparkSession, path: str, schema: T.StructType = CORPUS_SCHEMA) -> DataFrame:
    """Read JSONL written by :func:`write_jsonl` with an explicit schema."""
    parts = current_output(spark, path)
    return spark.read.schema(schema).option("mode", "FAILFAST").option("maxStringLen", MAX_STRING).json(parts)


# Characters Spark escapes in partition directory names.
_PARTITION_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(1, 32)}


def partition_dir(column: str, value: str | None) -> str:
    """Directory name of one partition value, escaped as Spark writes it.

    Spark has one folder for NULL and ''.  To tell them apart, values of
    underscores alone get one more: '' is in ``_``.
    """
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    if not value.strip("_"):
        value += "_"
    escaped = "".join(f"%{ord(ch):02X}" if ch in _PARTITION_ESCAPED else ch for ch in value)
    return f"{column}={escaped}"


def write_jsonl_partitioned(df: DataFrame, root: str, column: str, values: Iterable[str] | None = None) -> dict:
    """Write one JSONL output per value of ``column`` under ``root``.

    Only the partitions that receive rows are replaced (dynamic partition
    overwrite), so other values' earlier outputs stay.  Each value listed in
    ``values`` that has no rows is given an empty output, replacing its
    earlier one.  Row counts per listed value are gathered during the write;
    returns them.
    """
    listed = list(dict.fromkeys(values or []))
    obs = Observation("rows_per_partition")
    metrics = [F.count_if(F.col(column) == F.lit(v)).alias(f"v{i}") for i, v in enumerate(listed)]
    observed = df.observe(obs, F.count(F.lit(1)).alias("total"), *metrics)
    (
        observed.withColumn(column, F.regexp_replace(column, r"\A_*\z", "$0_"))
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .json(root)
    )
    got = obs.get
    counts = {v: int(got.get(f"v{i}", 0) or 0) for i, v in enumerate(listed)}
    spark = df.sparkSession
    empty_schema = T.StructType([f for f in df.schema.fields if f.name != column])
    for v, n in counts.items():
        if n == 0:
            empty = spark.createDataFrame([], empty_schema)
            empty.write.mode("overwrite").options(**_WRITE_OPTIONS).json(f"{root.rstrip('/')}/{partition_dir(column, v)}")
    return counts


def write_jsonl_by_language(df: DataFrame, root: str, languages: Iterable[str] | None = None,
                            column: str = "language") -> dict:
    """One JSONL output per language under ``root``, replacing only the languages written."""
    return write_jsonl_partitioned(df, root, column, languages)


def read_jsonl_partitioned(spark: SparkSession, root: str, schema: T.StructType, column: str) -> DataFrame:
    """Read every partition written by :func:`write_jsonl_partitioned`, with ``column`` restored."""
    full = T.StructType([f for f in schema.fields if f.name != column] + [T.StructField(column, T.StringType())])
    rows = spark.read.schema(full).option("mode", "FAILFAST").option("maxStringLen", MAX_STRING).json(root)
    return rows.withColumn(column, F.regexp_replace(column, r"\A(_*)_\z", "$1"))
