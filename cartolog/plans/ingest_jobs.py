"""Jobs for changeset ingest, periods, samples, refresh and merge.

Jobs that must write (the store, the XML export) write under a fresh folder
inside the session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartolog.operators.periods import (
    closed_with_changes,
    distinct_versions,
    in_time_window,
    sample_windows,
    assign_periods,
)
from cartolog.operators import reports
from cartolog.operators.changesets import clean_changesets, normalize_changesets, user_first_changeset
from cartolog.operators.report_changes import report_changes
from cartolog.plans import ingest
from cartolog.plans.inputs import Inputs
from cartolog.session import run_dir, stored
from cartolog.sources import xml as sx
from cartolog.sources.manifest import TAIL_PERIOD, parse_periods
from cartolog.sources.store import STORE_COLUMNS, base_name


def _periods(i: Inputs) -> DataFrame:
    return parse_periods(i.table("period_manifest"))


def parse_period_manifest_job(spark: SparkSession, base: str) -> DataFrame:
    """Typed periods of both manifests plus the open tail."""
    return _periods(Inputs(spark, base))


def changeset_xml_to_store_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw changeset XML to the period-partitioned store; returns the written rows."""
    i = Inputs(spark, base)
    rows = ingest.store_rows_from_xml(i.table("changeset_feed"), _periods(i))
    report = ingest.write_store(rows, run_dir(spark, "store"))
    return ingest.read_partitioned_store(spark, report.path)


def changeset_xml_flat_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw changeset XML to flat rows (four tags as columns); returns the written rows."""
    i = Inputs(spark, base)
    flat = sx.flat_elements(i.table("changeset_feed"))
    path = run_dir(spark, "flat")
    flat.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def changeset_feed_validation_job(spark: SparkSession, base: str) -> DataFrame:
    """Every data problem of every feed element."""
    return sx.validate_feed(Inputs(spark, base).table("changeset_feed"))


def refresh_tail_period_job(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild only the store's tail from the feed; history periods are not copied."""
    i = Inputs(spark, base)
    tail = i.store.where(ingest.period_of_file(F.col("filename")) == TAIL_PERIOD)
    layout = ingest.lay_out_store(tail, run_dir(spark, "store"))
    return ingest.refresh_tail(i.table("changeset_feed"), _periods(i), layout.path)


def upsert_changesets_job(spark: SparkSession, base: str) -> DataFrame:
    """Merge the parsed feed into the store by id, written to a new location."""
    i = Inputs(spark, base)
    batch = ingest.latest_per_id(sx.parse_elements(i.table("changeset_feed"), keep=("seq", "pos")))
    merged = ingest.upsert(i.store, batch)
    path = run_dir(spark, "merged")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_sample_windows_job(spark: SparkSession, base: str) -> DataFrame:
    """Trial data set: changesets overlapping each sample window."""
    i = Inputs(spark, base)
    return sample_windows(i.store, _periods(i)).select("window", *STORE_COLUMNS)


def changesets_in_window_job(spark: SparkSession, base: str) -> DataFrame:
    """Closed, non-empty changesets overlapping March 2020 (UTC)."""
    i = Inputs(spark, base)
    rows = closed_with_changes(distinct_versions(i.store))
    after = F.to_timestamp(F.lit("2020-03-01T00:00:00Z"), "yyyy-MM-dd'T'HH:mm:ssX")
    before = F.to_timestamp(F.lit("2020-04-01T00:00:00Z"), "yyyy-MM-dd'T'HH:mm:ssX")
    return in_time_window(rows, after, before).select("id", "created_at", "closed_at", "uid", "num_changes")


def repartition_store_job(spark: SparkSession, base: str) -> DataFrame:
    """Re-lay distinct changeset versions by the history manifest; returns the written rows."""
    i = Inputs(spark, base)
    rows = closed_with_changes(distinct_versions(i.store))
    placed = assign_periods(rows, _periods(i)).select("period", *STORE_COLUMNS)
    report = ingest.write_store(placed, run_dir(spark, "store"))
    return ingest.read_partitioned_store(spark, report.path).select("period", "id", "created_at", "closed_at", "uid", "num_changes")


def changesets_to_xml_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the tail file's changesets as bz2 XML and read them back with the ingest parser."""
    i = Inputs(spark, base)
    tail = i.store.where(base_name(F.col("filename")).endswith("cs_latest.parquet"))
    rows = closed_with_changes(distinct_versions(tail))
    path = run_dir(spark, "xml")
    sx.write_changesets_xml(rows, path)
    return sx.parse_elements(sx.read_changeset_xml(spark, path))


def quarantined_feed_elements_job(spark: SparkSession, base: str) -> DataFrame:
    """Feed elements set aside by ingest (malformed timestamps or unreadable XML)."""
    return sx.quarantined_elements(Inputs(spark, base).table("changeset_feed"), keep=("seq", "pos"))


def report_changes_after_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly figures that merging the feed into the store changes, before and after."""
    i = Inputs(spark, base)
    batch = ingest.latest_per_id(sx.parse_elements(i.table("changeset_feed"), keep=("seq", "pos"))).withColumn("filename", F.lit(""))
    clean = stored(i.clean, "clean")
    published = reports.monthly_editors(clean, user_first_changeset(clean)), reports.monthly_hosts(clean)
    return report_changes(clean, clean_changesets(normalize_changesets(batch)), *published)


def write_trial_dump_job(spark: SparkSession, base: str) -> DataFrame:
    """The sample windows as a bz2 XML dump for trial builds, read back by the ingest parser."""
    i = Inputs(spark, base)
    path = run_dir(spark, "trial")
    sx.write_changesets_xml(sample_windows(i.store, _periods(i)), path, mode="overwrite")
    return sx.read_changesets(spark, path)
