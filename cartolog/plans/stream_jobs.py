"""Streaming jobs run to completion over the feed table (available-now
trigger), returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartolog.plans.inputs import Inputs
from cartolog.session import run_dir
from cartolog.streaming import feed as sf


def feed_source(base: str) -> str:
    """Glob naming exactly the feed table of a table folder (the file stream
    source reads folders or globs, not single files)."""
    return f"{base.rstrip('/')}/changeset_fee[d].parquet"


def stream_changeset_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest state of every changeset after consuming the whole feed."""
    Inputs(spark, base)
    paths = sf.StreamPaths(run_dir(spark, "stream-upsert"))
    sf.run_all(sf.start_changeset_upsert(spark, feed_source(base), paths))
    return sf.changeset_state(spark, paths)


def stream_monthly_editor_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Monthly changesets per editor label, kept up to date with every batch of the feed."""
    Inputs(spark, base)
    paths = sf.StreamPaths(run_dir(spark, "stream-upsert"))
    sf.run_all(sf.start_changeset_upsert(spark, feed_source(base), paths, counts=True))
    return sf.live_monthly_counts(spark, paths)


def stream_late_changesets_job(spark: SparkSession, base: str) -> DataFrame:
    """Element occurrences delivered more than an hour after closing."""
    Inputs(spark, base)
    paths = sf.StreamPaths(run_dir(spark, "stream-late"))
    sf.run_all([sf.start_late_changesets(spark, feed_source(base), paths)])
    return spark.read.parquet(paths.output)


def stream_new_contributors_job(spark: SparkSession, base: str) -> DataFrame:
    """First appearance of every registered uid in the feed."""
    i = Inputs(spark, base)
    paths = sf.StreamPaths(run_dir(spark, "stream-contributors"))
    sf.run_all([sf.start_new_contributors(spark, feed_source(base), i.store.select("uid"), paths)])
    return sf.new_contributors(spark, paths)


def stream_dedup_elements_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct feed elements with their first delivery and copies."""
    Inputs(spark, base)
    paths = sf.StreamPaths(run_dir(spark, "stream-dedup"))
    sf.run_all([sf.start_dedup_elements(spark, feed_source(base), paths)])
    return sf.distinct_elements(spark, paths)
