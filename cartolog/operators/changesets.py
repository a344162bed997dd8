"""Core changeset models: normalized rows, the latest version per id, users'
first changesets and per-user numbering.

At scale the store is partitioned by period and the cleaned table is shuffled
once on ``id``; later reports reuse that partitioning where they can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartolog.functions import editor_label, normalize_host, tag, tag_lower
from cartolog.sources.store import base_name

NORMALIZED_COLUMNS = (
    "id", "created_at", "closed_at", "uid", "user", "num_changes",
    "min_lat", "min_lon", "max_lat", "max_lon",
    "created_by", "imagery_used", "host", "hashtags", "filename",
)
CLEAN_COLUMNS = ("id", "closed_at", "created_by", "uid", "host")
FACT_COLUMNS = NORMALIZED_COLUMNS[:-1]


def normalize_changesets(store: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep ten attributes, promote three lower-cased tags and the normalized
    host, and strip the directory from ``filename``.  One row per input row.
    ``extra`` names further input columns to carry along."""
    t = F.col("tags")
    return store.select(
        "id", "created_at", "closed_at", "uid", "user", "num_changes",
        "min_lat", "min_lon", "max_lat", "max_lon",
        tag_lower(t, "created_by").alias("created_by"),
        tag_lower(t, "imagery_used").alias("imagery_used"),
        normalize_host(tag(t, "host")).alias("host"),
        tag_lower(t, "hashtags").alias("hashtags"),
        base_name(F.col("filename")).alias("filename"),
        *extra,
    )


def _pick_latest(df: DataFrame, tie_break: list[str], columns: tuple[str, ...]) -> DataFrame:
    """One row per id: the latest closed_at first (NULL last), then the
    ``tie_break`` columns ascending with NULLs last.

    A single ``min`` over a struct sort key, so rows of a hot id are combined
    map-side before the shuffle.  Columns that are part of the key are read
    back from it rather than carried twice, which keeps the shuffled rows small.
    """
    closed = F.col("closed_at")
    key = [closed.isNull().alias("n_closed_at"), (-F.unix_micros(closed)).alias("k_closed_at")]
    for name in tie_break:
        key += [F.col(name).isNull().alias(f"n_{name}"), F.col(name).alias(f"k_{name}")]
    keyed = {"closed_at", *tie_break}
    payload = [F.col(c).alias(f"v_{c}") for c in columns if c != "id" and c not in keyed]
    best = df.groupBy("id").agg(F.min(F.struct(*key, *payload)).alias("best"))
    out = []
    for c in columns:
        if c == "id":
            out.append(F.col("id"))
        elif c == "closed_at":
            out.append(F.timestamp_micros(-F.col("best.k_closed_at")).alias("closed_at"))
        elif c in keyed:
            out.append(F.col(f"best.k_{c}").alias(c))
        else:
            out.append(F.col(f"best.v_{c}").alias(c))
    return best.select(*out)


def clean_changesets(normalized: DataFrame) -> DataFrame:
    """The latest version of each changeset id: latest closed_at (NULL lowest),
    ties by created_by, uid, host ascending with NULLs last."""
    narrow = normalized.select(*CLEAN_COLUMNS)
    return _pick_latest(narrow, ["created_by", "uid", "host"], CLEAN_COLUMNS)


def changeset_facts(normalized: DataFrame) -> DataFrame:
    """Full-width latest version of each changeset, chosen as in
    ``clean_changesets`` and then by every other column, so it is determined."""
    rest = [c for c in FACT_COLUMNS if c not in ("id", "closed_at", "created_by", "uid", "host")]
    return _pick_latest(normalized, ["created_by", "uid", "host", *rest], FACT_COLUMNS)


def registered_only(df: DataFrame) -> DataFrame:
    """Rows of registered users (anonymous edits carry uid 0)."""
    return df.where(F.col("uid") > 0)


def user_first_changeset(clean: DataFrame) -> DataFrame:
    """Per registered uid, the id closed first (NULL times ignored, ties to the
    smallest id); NULL when all the user's times are NULL."""
    closed = F.col("closed_at")
    first = F.min(F.when(closed.isNotNull(), F.struct(closed.alias("t"), F.col("id").alias("id"))))
    return (
        registered_only(clean)
        .groupBy("uid")
        .agg(first.alias("first"))
        .select("uid", F.col("first.id").alias("first_cs_id"))
    )


def with_editor_label(df: DataFrame, source: str = "created_by", target: str = "created_by") -> DataFrame:
    """Replace/add the editor label of a lower-cased created_by column."""
    return df.withColumn(target, editor_label(F.col(source)))


OPEN_BUCKET_IDS = 100_000


def _order_bucket(ts: Column, tie: Column) -> Column:
    """Bucket preserving the order (ts ascending, NULLs last, then tie): the
    hour of the instant, or for NULL instants a range of ``tie`` values
    placed after every hour, so no bucket holds all of a user's open rows."""
    hour = F.floor(F.unix_seconds(ts) / 3600)
    open_range = F.lit(2**62).cast("long") + F.floor(tie / OPEN_BUCKET_IDS)
    return F.when(ts.isNull(), open_range).otherwise(hour)


def rank_in_time_order(df: DataFrame, key: str, order_ts: str, tie: str) -> DataFrame:
    """Add ``position``: 1-based rank of each row within ``key`` ordered by
    ``order_ts`` ascending (NULLs last) then ``tie``.

    One key may hold a large share of all rows (a bot account), so rows are
    ranked within (key, hour) buckets (rows without a time: (key, range of
    ``tie``)) and shifted by the row counts of the key's earlier buckets; no
    single task sees a whole key.
    """
    bucketed = df.withColumn("_bucket", _order_bucket(F.col(order_ts), F.col(tie)))
    counts = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_bucket").orderBy(F.col(order_ts).asc_nulls_last(), F.col(tie).asc())
    ranked = bucketed.withColumn("_rn", F.row_number().over(within))
    return (
        ranked.join(offsets, [key, "_bucket"])
        .withColumn("position", (F.col("_rn") + F.col("_offset")).cast("long"))
        .drop("_bucket", "_rn", "_offset")
    )


def user_sequence(clean: DataFrame) -> DataFrame:
    """Number each registered user's changesets from 1 in closing order (NULL
    times last, ties by id)."""
    base = registered_only(clean).select("id", "uid", "closed_at")
    ranked = rank_in_time_order(base, "uid", "closed_at", "id")
    return ranked.select("id", "uid", F.col("position").alias("cs_number_per_user"))
