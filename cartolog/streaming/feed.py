"""Streaming jobs over the changeset feed: delivered files of raw XML elements
with their delivery order (``seq`` = file number, ``pos`` = place in file).

Every job reads the feed with the file stream source, keeps its progress in a
checkpoint folder (restarts neither lose nor repeat files), and appends its
output per micro-batch together with the batch id.  Output tables are read
back with a reduction that makes a replayed batch harmless, so the sinks are
effectively exactly-once without deleting anything.

* ``start_changeset_upsert`` keeps the latest version of every changeset id in
  Spark's state store and appends the changed ids per batch; the latest-state
  table is a reduction of that log.  With ``counts`` every batch also writes by
  how much it changes the monthly counts, which ``live_monthly_counts`` adds up.
* ``start_late_changesets`` is stateless.
* ``start_new_contributors`` and ``start_dedup_elements`` are streaming
  aggregations in update mode.
* ``compact_changeset_state`` folds the upsert log into snapshots.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartolog.functions import editor_label, month_of, tag_lower
from cartolog.sources.store import STORE_COLUMNS, STORE_SCHEMA
from cartolog.sources.xml import is_quarantined, parse_elements, with_raw

FEED_SCHEMA = "seq bigint, pos int, element string"
# Delivery convention of the feed: file number S covers the minute starting
# FEED_EPOCH + (S - FEED_EPOCH_SEQ) minutes (UTC).
FEED_EPOCH_SEQ = 7200000
FEED_EPOCH = "2026-09-01 00:00:00"


@dataclass
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoints."""

    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The delivered feed files under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")


def parsed_feed(stream: DataFrame) -> DataFrame:
    """Readable elements as typed rows with their delivery order."""
    return parse_elements(stream, keep=("seq", "pos"))


def start_quarantine(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Write elements with malformed timestamps (or unreadable ones) to a Parquet sink."""
    r = with_raw(stream)
    bad = r.where(is_quarantined(F.col("x"))).select("seq", "pos", "element")
    q = _writer(bad, paths.checkpoint("quarantine"), available_now).format("parquet").option("path", paths.quarantine).start()
    return q


# ---------------------------------------------------------------- upsert state


def start_changeset_upsert(
    spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True, max_files_per_trigger: int | None = None, counts: bool = False
) -> list[StreamingQuery]:
    """Start the upsert job and its quarantine; returns both queries.  ``counts``
    also keeps the monthly counts up to date.

    The latest version of every id lives in Spark's state store: a streaming
    ``max_by`` over delivery order (seq, pos), so the upsert is combined in
    the JVM and checkpointed with the query.  Each micro-batch appends the ids
    it changed, with the batch id, to the output log.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    version = F.struct(*STORE_COLUMNS, "seq", "pos")
    latest = parsed_feed(stream).groupBy("id").agg(F.max_by(version, F.struct("seq", "pos")).alias("v"))

    def append(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*[F.col(f"v.{c}").alias(c) for c in (*STORE_COLUMNS, "seq", "pos")])
        out.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(paths.output)
        if counts:
            _append_count_changes(spark, paths, batch_id)

    upsert = _writer(latest, paths.checkpoint("upsert"), available_now).outputMode("update").foreachBatch(append).start()
    return [upsert, start_quarantine(stream, paths, available_now)]


_VERSION_COLUMNS = (*STORE_COLUMNS, "seq", "pos")


def _latest_snapshot(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame | None, int]:
    """The newest compacted state and the last batch id it covers (-1 if none)."""
    try:
        snaps = spark.read.parquet(paths.snapshots)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, -1
    upto = snaps.agg(F.max("upto")).first()[0]
    return snaps.where(F.col("upto") == upto).select(*_VERSION_COLUMNS), upto


def _version_log(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every batch's changed versions; a feed without elements leaves no files, hence the schema."""
    return spark.read.schema(f"{STORE_SCHEMA}, seq bigint, pos int, batch_id bigint").parquet(paths.output)


def _reduced_versions(spark: SparkSession, paths: StreamPaths) -> tuple[DataFrame, int]:
    """Latest version per id (with seq and pos) from the newest snapshot plus
    the log batches after it, and the last batch id included."""
    snapshot, upto = _latest_snapshot(spark, paths)
    log = _version_log(spark, paths).where(F.col("batch_id") > upto)
    last = log.agg(F.max("batch_id")).first()[0]
    rows = log.select(*_VERSION_COLUMNS)
    if snapshot is not None:
        rows = snapshot.unionByName(rows)
    best = rows.groupBy("id").agg(F.max_by(F.struct(*_VERSION_COLUMNS), F.struct("seq", "pos")).alias("v"))
    state = best.select(*[F.col(f"v.{c}").alias(c) for c in _VERSION_COLUMNS])
    return state, upto if last is None else last


def _append_count_changes(spark: SparkSession, paths: StreamPaths, batch_id: int) -> None:
    """Write what a logged batch changes: one less where its ids were counted, one more where they are now.

    The old places come from the batches before it (the newest snapshot spares
    the older ones).  A replayed batch writes the same changes again under a new
    ``attempt``, and readers take one attempt of each batch.
    """
    columns = ["id", "closed_at", "tags", "seq", "pos"]
    log = _version_log(spark, paths)
    now = log.where(F.col("batch_id") == batch_id).select(*columns)
    snapshot, upto = _latest_snapshot(spark, paths)
    # After a replay the newest snapshot may already hold this batch.
    before = log.where((F.col("batch_id") < batch_id) & (F.col("batch_id") > (upto if upto < batch_id else -1))).select(*columns)
    if snapshot is not None and upto < batch_id:
        before = before.unionByName(snapshot.select(*columns))

    def places(rows: DataFrame, change: int) -> DataFrame:
        latest = rows.groupBy("id").agg(F.max_by(F.struct("closed_at", "tags"), F.struct("seq", "pos")).alias("v")).select("v.*")
        return monthly_editor_counts(latest).select("cs_month", "created_by", (F.col("cs_count") * change).alias("change"))

    moved = places(before.join(now.select("id").distinct(), "id", "left_semi"), -1).unionByName(places(now, 1))
    changes = moved.groupBy("cs_month", "created_by").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    changes.select("*", F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(uuid.uuid4().hex).alias("attempt")).write.mode("append").parquet(paths.counts)


def live_monthly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Changesets per UTC month of closing and editor label, as of the last finished batch."""
    log = spark.read.schema("cs_month timestamp, created_by string, change bigint, batch_id bigint, attempt string").parquet(paths.counts)
    # One short row per batch.
    finished = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    counts = log.join(finished, ["batch_id", "attempt"], "left_semi").groupBy("cs_month", "created_by").agg(F.sum("change").alias("cs_count"))
    return counts.where(F.col("cs_count") != 0)


def compact_changeset_state(spark: SparkSession, paths: StreamPaths) -> int:
    """Fold the log into a new snapshot ``snapshots/upto=<batch id>`` and return
    that batch id.  Readers then skip the older log batches (partition
    pruning on ``batch_id``); nothing is deleted."""
    state, last = _reduced_versions(spark, paths)
    _, upto = _latest_snapshot(spark, paths)
    if last > upto:
        state.write.mode("errorifexists").parquet(f"{paths.snapshots}/upto={last}")
    return last


def obsolete_log_batches(spark: SparkSession, paths: StreamPaths) -> list[str]:
    """Folders of log batches already folded into the newest snapshot.

    Readers never touch them again, so an operator may archive or remove them;
    the library itself deletes nothing.
    """
    _, upto = _latest_snapshot(spark, paths)
    if upto < 0:
        return []
    batches = spark.read.parquet(paths.output).select("batch_id").distinct().where(F.col("batch_id") <= upto)
    return [f"{paths.output}/batch_id={b}" for b in sorted(r.batch_id for r in batches.collect())]


def changeset_state(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest version of every changeset id with the seq it was delivered in.

    The log holds one row per id per batch that changed it (a replayed batch
    repeats identical rows), so the latest delivery per id is the state.
    """
    state, _ = _reduced_versions(spark, paths)
    return state.select(*STORE_COLUMNS, F.col("seq").alias("last_seq"))


def monthly_editor_counts(state: DataFrame) -> DataFrame:
    """Changesets per UTC month of closing and editor label over the latest
    versions: a later version that moves an id counts only where it now is."""
    closed = state.where(F.col("closed_at").isNotNull())
    return closed.groupBy(
        month_of(F.col("closed_at")).alias("cs_month"),
        editor_label(tag_lower(F.col("tags"), "created_by")).alias("created_by"),
    ).agg(F.count(F.lit(1)).alias("cs_count"))


# ----------------------------------------------------------- late deliveries


def file_start(seq) -> F.Column:
    """Start instant of the delivered file ``seq``: one file per minute."""
    return F.timestamp_add("MINUTE", seq - F.lit(FEED_EPOCH_SEQ), F.to_timestamp(F.lit(FEED_EPOCH)))


def late_elements(parsed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Element occurrences delivered more than ``threshold_seconds`` after closing."""
    lag = F.unix_seconds(file_start(F.col("seq"))) - F.unix_seconds(F.col("closed_at"))
    return parsed.where(F.col("closed_at").isNotNull() & (lag > threshold_seconds)).select(
        "seq", "pos", "id", "closed_at", F.floor(lag / 60).cast("long").alias("delay_minutes")
    )


def start_late_changesets(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Stream late element occurrences into a Parquet sink."""
    late = late_elements(parsed_feed(feed_stream(spark, source)))
    return _writer(late, paths.checkpoint("late"), available_now).format("parquet").option("path", paths.output).start()


# --------------------------------------------------------- new contributors


def start_new_contributors(
    spark: SparkSession, source: str, store_uids: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    """Track each registered uid's first delivered element and whether the
    stored history knows the uid.

    The store's distinct uids are written once per start of the job (under
    the job's folder); each micro-batch is joined with that table instead of
    rescanning the store.
    """
    known_path = f"{paths.root}/known_uids/{uuid.uuid4().hex}"
    store_uids.select("uid").where(F.col("uid") > 0).distinct().write.parquet(known_path)
    parsed = parsed_feed(feed_stream(spark, source)).where(F.col("uid") > 0)
    first = parsed.groupBy("uid").agg(F.min(F.struct("seq", "pos", "id")).alias("f"))

    def append(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.parquet(known_path).withColumn("in_store", F.lit(True))
        out = batch.join(known, "uid", "left").select(
            "uid", F.col("f.seq").alias("first_seq"), F.col("f.pos").alias("first_pos"), F.col("f.id").alias("first_id"),
            F.coalesce("in_store", F.lit(False)).alias("in_store"), F.lit(batch_id).alias("batch_id"),
        )
        out.write.mode("append").parquet(paths.output)

    return _writer(first, paths.checkpoint("contributors"), available_now).outputMode("update").foreachBatch(append).start()


def new_contributors(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per uid: its earliest delivered element and whether the store knew it."""
    log = spark.read.parquet(paths.output)
    best = log.groupBy("uid").agg(F.min(F.struct("first_seq", "first_pos", "first_id", "in_store")).alias("b"))
    return best.select("uid", "b.first_seq", "b.first_pos", "b.first_id", "b.in_store")


# ------------------------------------------------------------ exact re-sends


def start_dedup_elements(spark: SparkSession, source: str, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Count deliveries of every distinct element text, keeping its first delivery.

    Elements are keyed by their SHA-256 digest so the state holds 32 bytes per
    distinct element rather than its text.
    """
    feed = feed_stream(spark, source)
    keyed = with_raw(feed).select(
        F.sha2(F.col("element"), 256).alias("digest"), "seq", "pos", F.col("x._id").alias("id_text")
    )
    agg = keyed.groupBy("digest").agg(
        F.min(F.struct("seq", "pos", "id_text")).alias("first"), F.count(F.lit(1)).alias("copies")
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(paths.output)

    return _writer(agg, paths.checkpoint("dedup"), available_now).outputMode("update").foreachBatch(append).start()


def distinct_elements(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per distinct element: first delivery, raw id and number of copies."""
    log = spark.read.parquet(paths.output)
    latest = log.groupBy("digest").agg(F.max_by(F.struct("first", "copies"), F.col("batch_id")).alias("v"))
    return latest.select(
        F.col("v.first.seq").alias("seq"), F.col("v.first.pos").alias("pos"),
        F.col("v.first.id_text").alias("id_text"), F.col("v.copies").alias("copies"),
    )


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for bounded (available-now) queries to finish."""
    for q in queries:
        _run(q)
