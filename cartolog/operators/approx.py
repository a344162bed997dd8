"""Approximate and sampled reports: bounded-memory sketches for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartolog.functions import editor_label, month_of
from cartolog.operators.reports import split_list


def approx_active_users_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC month: HyperLogLog++ estimate of distinct registered users
    (relative standard deviation ``rsd``) and the exact changeset count."""
    c = clean.where(F.col("closed_at").isNotNull())
    return c.groupBy(month_of(F.col("closed_at")).alias("cs_month")).agg(
        F.approx_count_distinct(F.when(F.col("uid") > 0, F.col("uid")), rsd).cast("double").alias("approx_users"),
        F.count(F.lit(1)).alias("changesets"),
    )


def approx_edits_quantiles_by_editor(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per editor label: exact count and approximate 50/90/99th percentiles of
    edits per changeset (Greenwald-Khanna summaries, rank error 1/accuracy)."""
    f = facts.where(F.col("num_changes") > 0).select(editor_label(F.col("created_by")).alias("created_by"), "num_changes")
    q = F.percentile_approx("num_changes", [0.5, 0.9, 0.99], accuracy)
    agg = f.groupBy("created_by").agg(F.count(F.lit(1)).alias("changesets"), q.alias("q"))
    return agg.select(
        "created_by", "changesets",
        *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_hashtags(facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags with their changeset counts.

    Each latest changeset contributes each distinct hashtag once, so a plain
    count per hashtag (combined map-side) gives the exact number; the top ``k``
    is then taken from a table with one row per hashtag.
    """
    f = facts.where(F.col("hashtags").isNotNull() & F.col("closed_at").isNotNull())
    tags = f.select(F.explode(split_list(F.col("hashtags"))).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).cast("double").alias("approx_changesets"))
    w = Window.orderBy(F.col("approx_changesets").desc(), F.col("hashtag").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def stratified_changeset_sample(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of clean changesets within each editor label.

    Each id is kept when a seeded 64-bit hash of it falls below ``fraction``:
    the choice depends only on (id, seed), not on partitioning or other columns,
    and every stratum is sampled at the same rate.
    """
    buckets = 1 << 20
    h = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(buckets))
    return clean.where(h < F.lit(int(fraction * buckets))).select(
        "id", editor_label(F.col("created_by")).alias("created_by")
    )
