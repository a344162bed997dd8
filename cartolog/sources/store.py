"""The typed changeset store: one Parquet row per changeset per period file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartolog.session import table_path

STORE_COLUMNS = (
    "id", "created_at", "closed_at", "uid", "user", "num_changes",
    "min_lat", "min_lon", "max_lat", "max_lon", "tags",
)

STORE_SCHEMA = (
    "id bigint, created_at timestamp, closed_at timestamp, uid bigint, user string, "
    "num_changes int, min_lat double, min_lon double, max_lat double, max_lon double, "
    "tags map<string,string>"
)


def base_name(path: Column) -> Column:
    """The path with everything up to and including its last '/' removed."""
    return F.substring_index(path, "/", -1)


def scan_changesets(spark: SparkSession, path: str) -> DataFrame:
    """All period files of the store as one table.

    ``path`` is a Parquet file or folder.  Rows carry a ``filename`` column:
    the stored one when present; for a period-partitioned store the period's
    file name ``cs_<period>.parquet`` (part-file names are random); otherwise
    the path of the Parquet file the row was read from.
    """
    df = spark.read.parquet(path)
    if "period" in df.columns:
        df = df.withColumn("period", F.col("period").cast("string"))
    if "filename" not in df.columns:
        if "period" in df.columns:
            df = df.withColumn("filename", F.concat(F.lit("cs_"), F.col("period"), F.lit(".parquet")))
        else:
            df = df.withColumn("filename", F.col("_metadata.file_path"))
    return df


def read_store(spark: SparkSession, base: str) -> DataFrame:
    """The ``changesets`` table of a table folder."""
    return scan_changesets(spark, table_path(base, "changesets"))
