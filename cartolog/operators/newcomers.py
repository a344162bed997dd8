"""What becomes of new contributors: by the editor they began with, and by hashtag campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.functions import editor_label, month_of
from cartolog.operators.changesets import registered_only
from cartolog.operators.joins import skew_split_join
from cartolog.operators.reports import split_list
from cartolog.session import stored


def first_versions(clean: DataFrame) -> DataFrame:
    """(uid, closed_at, id, created_by) of each registered user's first closed changeset."""
    first = F.min(F.struct("closed_at", "id", "created_by"))
    return registered_only(clean).where(F.col("closed_at").isNotNull()).groupBy("uid").agg(first.alias("first")).select("uid", "first.*")


def editor_retention_by_label(clean: DataFrame, months: int = 6) -> DataFrame:
    """Per editor label: its newcomers, those who began at least ``months`` before
    the newest changeset, and how many of these were active in exactly that month."""
    newest = clean.agg(month_of(F.max("closed_at")).alias("newest"))
    newcomers = first_versions(clean).select("uid", editor_label(F.col("created_by")).alias("created_by"), month_of(F.col("closed_at")).alias("began"))
    active = registered_only(clean).select("uid", month_of(F.col("closed_at")).alias("month")).distinct().withColumn("active", F.lit(True))
    later = newcomers.withColumn("month", F.add_months("began", months).cast("timestamp")).join(active, ["uid", "month"], "left").crossJoin(F.broadcast(newest))
    observed = F.col("month") <= F.col("newest")
    counts = later.groupBy("created_by").agg(
        F.count(F.lit(1)).alias("newcomers"), F.count_if(observed).alias("observed"), F.count_if(observed & F.col("active").isNotNull()).alias("retained")
    )
    return counts.withColumn("share", F.when(F.col("observed") > 0, F.col("retained") / F.col("observed")).cast("double"))


def campaign_outcomes(changesets: DataFrame) -> DataFrame:
    """Per hashtag: its changesets, edits, contributors, newcomers, and newcomers
    who later made a changeset without it.

    ``changesets`` has the latest (id, closed_at, uid, num_changes, hashtags).
    The last figure is a difference of two counts, a user's later changesets
    less those with the hashtag, so edits never meet other campaigns' hashtags.
    """
    closed = changesets.where(F.col("closed_at").isNotNull())
    firsts = registered_only(closed).groupBy("uid").agg(F.min(F.struct("closed_at", "id")).alias("first"))
    rows = stored(skew_split_join(closed, firsts, "uid", "left", store_large=True).select(
        "uid", "closed_at", "num_changes", split_list(F.col("hashtags")).alias("hashtags"),
        F.coalesce(F.col("id") == F.col("first.id"), F.lit(False)).alias("is_first"), (F.col("closed_at") > F.col("first.closed_at")).alias("later"),
    ), "campaigns")
    per_user = rows.select("*", F.explode("hashtags").alias("hashtag")).groupBy("hashtag", "uid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("num_changes").alias("edits"), F.min("closed_at").alias("first_closed"), F.max("closed_at").alias("last_closed"),
        F.max("is_first").alias("is_new"), F.count_if("later").alias("later_with"),
    )
    every = rows.groupBy("uid").agg(F.count_if("later").alias("later_all"))
    joined = per_user.join(every.withColumn("is_new", F.lit(True)), ["uid", "is_new"], "left")
    return joined.groupBy("hashtag").agg(
        F.sum("n").alias("changesets"), F.sum("edits").alias("edits"), F.min("first_closed").alias("first_closed"), F.max("last_closed").alias("last_closed"),
        F.count_if(F.col("uid") > 0).alias("contributors"), F.count_if("is_new").alias("newcomers"), F.count_if(F.col("later_all") > F.col("later_with")).alias("continued"),
    )
