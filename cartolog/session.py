"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Bytes of rows that a Python worker gets at a time.
BATCH_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Month and year buckets are computed with ``date_trunc`` / ``year``, which
    follow the session zone; all changeset times are UTC instants.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers a few MB at a time, however long their texts are.

    By default a batch takes up to 64 MB, several times over: in Spark, on its
    way, and in the worker, which keeps much of it for later.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session (tests,
    a laptop) may lack it; there a folder under ``spark.local.dir`` is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        sc = spark.sparkContext
        path = sc.getCheckpointDir()
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
            local = spark.conf.get("spark.local.dir", "/tmp")
            path = f"{local.rstrip('/')}/cartolog-checkpoints"
            spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cartolog/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "step") -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage like a checkpoint, but computes the rows only once
    and leaves Spark with the table's size.  The files stay until the shared
    folder is cleaned, since the result reads them whenever it is used.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    # No one reads the shuffles of this write again, but their files would stay until the driver collects garbage.
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def table_path(base: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"
