"""Operators over the file catalog and its gzip blob store.

The catalog holds metadata of one source file per row, without content; the
blob store holds ``(blob_id, payload)`` with the gzip of each file's bytes in
the charset the catalog row declares.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusforge.config import CATALOG_EXTENSIONS, HOST_URL, SOURCE_CATALOG, Limits, language_list
from corpusforge.functions.codecs import gunzip, open_blob
from corpusforge.functions.dates import iso_commit_date
from corpusforge.functions.paths import extension_allowed
from corpusforge.operators.gate import with_gate
from corpusforge.operators.partitioning import keep_wanted, spread_keys
from corpusforge.schema import CATALOG_COLUMNS, CORPUS_COLUMNS, PROJECTED_CATALOG_COLUMNS
from corpusforge.session import ship_package
from corpusforge.sources.objects import ObjectStore, read_objects


def scan_catalog(catalog: DataFrame, languages: Iterable[str]) -> DataFrame:
    """Rows of the requested languages, tagged ``requested_language``.

    The language test is exact (case included) and reaches the Parquet scan as
    one pushed ``IN`` filter, so only one scan runs however many languages are
    asked for.  A language asked for twice yields its rows twice.
    """
    langs = language_list(languages)
    cols = [F.col(c) for c in CATALOG_COLUMNS]
    if not langs:
        return catalog.select(*cols, F.lit(None).cast("string").alias("requested_language")).where(F.lit(False))
    rows = catalog.select(*cols).where(F.col("language").isin(sorted(set(langs))))
    repeats = {lang: langs.count(lang) for lang in set(langs)}
    if max(repeats.values()) == 1:
        return rows.withColumn("requested_language", F.col("language"))
    times = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in repeats.items() for x in (F.lit(k), F.lit(v))]), F.col("language")),
        F.lit(0),
    )
    return rows.withColumn("requested_language", F.explode(F.array_repeat(F.col("language"), times)))


def with_extension_check(
    rows: DataFrame, allow_lists: Mapping[str, tuple[str, ...]] = CATALOG_EXTENSIONS, out_col: str = "extension_ok"
) -> DataFrame:
    """Add whether the row's extension is allowed for its requested language."""
    return rows.withColumn(out_col, extension_allowed("extension", "requested_language", allow_lists))


def filter_language_extensions(
    rows: DataFrame, allow_lists: Mapping[str, tuple[str, ...]] = CATALOG_EXTENSIONS
) -> DataFrame:
    """Keep rows whose normalized extension is on the requested language's list."""
    return rows.where(extension_allowed("extension", "requested_language", allow_lists))


def fetch_blobs(rows: DataFrame, blob_store: DataFrame) -> DataFrame:
    """Attach ``raw``: the uncompressed object named by each row's ``blob_id``.

    A missing object or a payload that is not one complete gzip stream gives
    NULL and never stops the job.  Only objects some row names are read, and
    each is uncompressed once however many rows name it.
    """
    ship_package(rows.sparkSession)
    ids = spread_keys(rows.select("blob_id").distinct(), "blob_id")
    store = spread_keys(blob_store.select("blob_id", "payload"), "blob_id")
    raw = ids.join(store, "blob_id", "inner").select(
        F.col("blob_id").alias("_raw_blob_id"), gunzip(F.col("payload")).alias("raw")
    )
    return rows.join(raw, rows["blob_id"] == raw["_raw_blob_id"], "left").drop("_raw_blob_id")


def open_keys(keys: DataFrame, blob_store: DataFrame) -> DataFrame:
    """Fetch and decode the object of each distinct ``(blob_id, src_encoding)`` key.

    Returns one row per key with ``found`` (the store holds the object),
    ``unzipped`` (it is one complete gzip stream) and ``content`` (the strict
    decoding, or NULL).  The payloads return to the keys on
    ``blob_id``, the partitioning both sides already share, and are decoded
    last: a Python step hides its input's partitioning from the planner, so
    nothing is joined after it.
    """
    ship_package(keys.sparkSession)
    store = spread_keys(blob_store.select("blob_id", "payload"), "blob_id")
    fetched = keys.join(store, "blob_id", "inner").select("blob_id", "src_encoding", "payload")
    # The key side is renamed so that names stay unambiguous in this self-join.
    k = keys.select(F.col("blob_id").alias("_k_blob_id"), F.col("src_encoding").alias("_k_src_encoding"))
    # NULL-safe charset test written so that it stays a residual condition: blob_id
    # remains the only join key.
    same_charset = F.coalesce(
        F.col("_k_src_encoding") == F.col("src_encoding"),
        F.col("_k_src_encoding").isNull() & F.col("src_encoding").isNull(),
    )
    joined = k.join(fetched, (F.col("_k_blob_id") == F.col("blob_id")) & same_charset, "left")
    return joined.select(
        F.col("_k_blob_id").alias("blob_id"),
        F.col("_k_src_encoding").alias("src_encoding"),
        F.col("blob_id").isNotNull().alias("found"),
        open_blob(F.col("payload"), F.col("_k_src_encoding")).alias("_blob"),
    ).select(
        "blob_id",
        "src_encoding",
        "found",
        F.coalesce(F.col("_blob.unzipped"), F.lit(False)).alias("unzipped"),
        F.col("_blob.content").alias("content"),
    )


def open_objects(keys: DataFrame, blob_store: DataFrame | ObjectStore, limits: Limits) -> DataFrame:
    """Open and gate each distinct ``(blob_id, src_encoding)`` once.

    Returns one row per key with ``found``, ``unzipped``, ``content`` and the
    gate's ``num_lines``, ``num_tokens`` and ``reject_reason``.  Deduplicating
    keys first means a blob named by many catalog rows is fetched, decoded
    and tokenized once, and the store join is one-to-one, so no key can skew
    it.
    """
    opened = read_objects(keys, blob_store) if isinstance(blob_store, ObjectStore) else open_keys(keys, blob_store)
    return with_gate(opened, "content", limits)


def join_on_object(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Attach per-object outcomes to catalog rows on ``(blob_id, src_encoding)``.

    The keys compare NULL-safely, so a row with a missing charset still
    meets its (unreadable) object instead of silently disappearing.  A blob
    named by very many rows makes this join skewed on the row side; adaptive
    execution splits that partition and repeats the single object row.
    """
    o = objects.withColumnRenamed("blob_id", "_o_blob_id").withColumnRenamed("src_encoding", "_o_src_encoding")
    cond = rows["blob_id"].eqNullSafe(o["_o_blob_id"]) & rows["src_encoding"].eqNullSafe(o["_o_src_encoding"])
    return rows.join(o, cond, "inner").drop("_o_blob_id", "_o_src_encoding")


def catalog_outcomes(
    rows: DataFrame,
    blob_store: DataFrame | ObjectStore,
    limits: Limits = Limits(),
    allow_lists: Mapping[str, tuple[str, ...]] | None = CATALOG_EXTENSIONS,
    object_partitions: int | None = None,
    wanted_bits: int = 1 << 26,
) -> DataFrame:
    """Every scanned row with its counts and first failing test, and content when kept.

    ``reject_reason`` is ``bad_extension``, ``unreadable``, ``empty``,
    ``line_count``, ``token_count`` or NULL for a kept row.  The extension is
    tested before any blob is fetched; ``allow_lists=None`` skips that test.
    A blob table leaves out most objects that no row asks for where it is read
    (see :func:`keep_wanted`); of an :class:`ObjectStore` only those asked for are opened.
    Filtering the result on ``reject_reason IS NULL`` prunes the rejected
    branch and pushes the test into the per-object side of the join.
    """
    if allow_lists is None:
        ok = rows
        bad = None
    else:
        checked = with_extension_check(rows, allow_lists, "_ext_ok")
        ok = checked.where(F.col("_ext_ok")).drop("_ext_ok")
        bad = checked.where(~F.col("_ext_ok")).drop("_ext_ok")
    keys = spread_keys(ok.select("blob_id", "src_encoding").distinct(), "blob_id", partitions=object_partitions)
    if isinstance(blob_store, DataFrame):
        blob_store = keep_wanted(blob_store.select("blob_id", "payload"), ok.select("blob_id"), "blob_id", wanted_bits)
    objects = open_objects(keys, blob_store, limits)
    # Rejected rows are only counted, so their text does not travel through the join-back.
    objects = objects.withColumn("content", F.when(F.col("reject_reason").isNull(), F.col("content")))
    tagged = join_on_object(ok, objects)
    if bad is None:
        return tagged
    rejected = bad.select(
        *[F.col(c) for c in rows.columns],
        F.lit(None).cast("boolean").alias("found"),
        F.lit(None).cast("boolean").alias("unzipped"),
        F.lit(None).cast("string").alias("content"),
        F.lit(None).cast("bigint").alias("num_lines"),
        F.lit(None).cast("bigint").alias("num_tokens"),
        F.lit("bad_extension").alias("reject_reason"),
    )
    return tagged.unionByName(rejected)


def project_catalog(rows: DataFrame) -> DataFrame:
    """The eleven projected catalog fields, renaming the catalog's own columns."""
    return rows.select(
        F.col("content"),
        F.col("detected_licenses").alias("licenses"),
        F.col("license_type"),
        F.lit(HOST_URL).alias("host_url"),
        F.col("repo_name"),
        F.col("path").alias("file_path"),
        F.col("language"),
        F.col("extension"),
        F.col("branch_name").alias("branch"),
        F.col("revision_id"),
        iso_commit_date("committer_date").alias("commit_date"),
        *[F.col(c) for c in rows.columns if c in ("num_tokens", "requested_language", "num_lines")],
    )


def normalize_catalog(projected: DataFrame) -> DataFrame:
    """Give projected catalog rows the 13-column corpus shape, ``source = 'stack'``."""
    missing = [c for c in PROJECTED_CATALOG_COLUMNS if c not in projected.columns]
    if missing:
        raise ValueError(f"not a projected catalog frame, missing {missing}")
    return projected.withColumn("source", F.lit(SOURCE_CATALOG)).select(*CORPUS_COLUMNS)
