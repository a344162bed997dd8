"""Store audits: row counts per file, repeated ids and copies across periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartolog.sources.store import STORE_COLUMNS, base_name


def rows_per_file(store: DataFrame) -> DataFrame:
    """Rows per period file (directory stripped), before any deduplication, by file name."""
    return (
        store.groupBy(base_name(F.col("filename")).alias("filename"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy("filename")
    )


def duplicate_id_report(normalized: DataFrame) -> DataFrame:
    """Ids stored in two or more rows, with rows, files and distinct closing times.

    The distinct counts shuffle a row several times over, so ids are counted
    first and only the rows of repeated ids go on.  Repeated ids grow with the
    store and are therefore merged, never broadcast.
    """
    repeated = normalized.groupBy(F.col("id").alias("repeated_id")).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return (
        normalized.join(repeated.hint("merge"), F.col("id").eqNullSafe(F.col("repeated_id")))
        .groupBy("id", "rows")
        .agg(F.count_distinct("filename").alias("files"), F.count_distinct("closed_at").alias("closings"))
    )


def _fingerprint() -> Column:
    """SHA-256 of every store column but the file name; tag maps count as sets of entries."""
    # Adding 0.0 makes -0.0 equal to 0.0.
    values = [(F.col(c) + 0.0 if c.startswith(("min_", "max_")) else F.col(c)).cast("string").alias(c) for c in STORE_COLUMNS if c != "tags"]
    tags = F.array_sort(F.map_entries(F.col("tags"))).alias("tags")
    return F.unhex(F.sha2(F.to_json(F.struct(*values, tags)), 256))


def period_boundary_copies(store: DataFrame) -> DataFrame:
    """Ids stored in two or more distinct files: the sorted file names and
    whether all copies agree in every column except the file name.

    Rows are compared by their digests, so neither comments nor tags are
    shuffled and no id's rows are collected into one list.
    """
    rows = store.select("id", base_name(F.col("filename")).alias("file"), _fingerprint().alias("digest"))
    per_id = rows.groupBy("id").agg(
        F.array_sort(F.collect_set("file")).alias("files"), F.min("digest").alias("lo"), F.max("digest").alias("hi")
    )
    return per_id.where(F.size("files") >= 2).select("id", "files", (F.col("lo") == F.col("hi")).alias("identical"))
