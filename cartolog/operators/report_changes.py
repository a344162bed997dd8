"""Which monthly figures a merge of newer changesets changes, without a rebuild.

Only changesets with a new version, and users who have one of them, are looked
at.  Their old rows count as minus one and their new rows as plus one; what adds
up to a difference per month and label is applied to the published figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartolog.functions import editor_label, host_label, month_of
from cartolog.operators.changesets import registered_only
from cartolog.operators.newcomers import first_versions
from cartolog.session import stored


def _signed(rows: DataFrame, report: str, label: Column, count: int, first: int = 0) -> DataFrame:
    return rows.select(F.lit(report).alias("report"), month_of(F.col("closed_at")).alias("cs_month"), label.alias("label"), F.lit(count).alias("count"), F.lit(first).alias("first"))


def monthly_differences(clean: DataFrame, batch: DataFrame) -> DataFrame:
    """(report, cs_month, label, count, first): what changes in ``monthly_editors``
    and ``monthly_hosts`` when ``batch`` replaces the clean changesets with its ids."""
    batch = stored(batch, "batch")
    replaced = stored(clean.join(batch.select("id"), "id", "left_semi"), "replaced")
    users = registered_only(replaced.select("uid").unionByName(batch.select("uid"))).distinct()
    theirs = stored(clean.join(users, "uid", "left_semi"), "theirs")
    merged = theirs.join(batch.select("id"), "id", "left_anti").unionByName(registered_only(batch))
    editor, host = editor_label(F.col("created_by")), host_label(F.col("host"))
    parts = [
        _signed(replaced, "monthly_editors", editor, -1), _signed(batch, "monthly_editors", editor, 1),
        _signed(replaced, "monthly_hosts", host, -1), _signed(batch, "monthly_hosts", host, 1),
        _signed(first_versions(theirs), "monthly_editors", editor, 0, -1), _signed(first_versions(merged), "monthly_editors", editor, 0, 1),
    ]
    summed = reduce(DataFrame.unionByName, parts).groupBy("report", "cs_month", "label").agg(F.sum("count").alias("count"), F.sum("first").alias("first"))
    return summed.where((F.col("count") != 0) | (F.col("first") != 0))


def report_changes(clean: DataFrame, batch: DataFrame, editors: DataFrame, hosts: DataFrame) -> DataFrame:
    """(report, cs_month, label, old_count, new_count, old_first, new_first) for every
    figure of the published ``editors`` and ``hosts`` reports that the merge changes."""
    published = editors.select(F.lit("monthly_editors").alias("report"), "cs_month", F.col("created_by").alias("label"), "cs_count", "cs_count_first_cs").unionByName(
        hosts.select(F.lit("monthly_hosts").alias("report"), "cs_month", F.col("host").alias("label"), "cs_count", F.lit(None).cast("bigint").alias("cs_count_first_cs"))
    )
    d, p = monthly_differences(clean, batch).alias("d"), published.alias("p")
    same = (F.col("d.report") == F.col("p.report")) & F.col("d.cs_month").eqNullSafe(F.col("p.cs_month")) & F.col("d.label").eqNullSafe(F.col("p.label"))
    old, first = F.coalesce("cs_count", F.lit(0)), F.when(F.col("d.report") == "monthly_editors", F.coalesce("cs_count_first_cs", F.lit(0)))
    return d.join(p, same, "left").select(
        "d.report", "d.cs_month", "d.label", old.alias("old_count"), (old + F.col("d.count")).alias("new_count"), first.alias("old_first"), (first + F.col("d.first")).alias("new_first")
    )
