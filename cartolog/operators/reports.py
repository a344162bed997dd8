"""Monthly and yearly reports over the cleaned changesets.

Every report is a ``groupBy`` with partial (map-side) aggregation, so a hot
key costs one combined row per task before the shuffle.  Labels are computed
from the lower-cased tag after the shuffle where the grouping allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartolog.functions import editor_label, host_family, host_label, month_of, normalize_host, tag, year_of
from cartolog.operators.changesets import FACT_COLUMNS, _pick_latest, normalize_changesets

# Tie-break order of changeset_facts after the closing time.
_FACT_TIE = ["created_by", "uid", "host"] + [
    c for c in FACT_COLUMNS if c not in ("id", "closed_at", "created_by", "uid", "host")
]


def latest_columns(normalized: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of ``changeset_facts`` for every id, carrying only what is needed.

    The tie-break runs as far down the facts order as the requested columns
    reach, so the values equal those of the full-width table while the
    shuffle moves fewer bytes.
    """
    needed = [c for c in columns if c not in ("id", "closed_at")]
    last = max([_FACT_TIE.index(c) for c in needed] + [2])
    tie = _FACT_TIE[: last + 1]
    carried = ["id", "closed_at"] + [c for c in tie if c not in ("id", "closed_at")]
    picked = _pick_latest(normalized.select(*carried), tie, tuple(carried))
    return picked.select("id", "closed_at", *needed)


def mark_first_changesets(clean: DataFrame, firsts: DataFrame) -> DataFrame:
    """Add ``first_cs_id``: the id itself on a user's first changeset, else NULL.

    Joined on the changeset id, which spreads evenly; the clean table is
    already hash-partitioned on ``id`` so only the first-changeset table moves.
    """
    f = firsts.where(F.col("first_cs_id").isNotNull()).select("first_cs_id")
    return clean.join(f, clean["id"] == f["first_cs_id"], "left")


def monthly_editors(clean: DataFrame, firsts: DataFrame) -> DataFrame:
    """Per UTC month of closing and editor label: changesets and first changesets."""
    marked = mark_first_changesets(clean, firsts)
    return (
        marked.groupBy(month_of(F.col("closed_at")).alias("cs_month"), editor_label(F.col("created_by")).alias("created_by"))
        .agg(F.count(F.lit(1)).alias("cs_count"), F.count("first_cs_id").alias("cs_count_first_cs"))
    )


def monthly_hosts(clean: DataFrame) -> DataFrame:
    """Per UTC month of closing and host label: changesets."""
    return clean.groupBy(
        month_of(F.col("closed_at")).alias("cs_month"), host_label(F.col("host")).alias("host")
    ).agg(F.count(F.lit(1)).alias("cs_count"))


def monthly_host_families(clean: DataFrame) -> DataFrame:
    """As ``monthly_hosts`` with known site prefixes collapsed to one family label."""
    return clean.groupBy(
        month_of(F.col("closed_at")).alias("cs_month"), host_family(F.col("host")).alias("host")
    ).agg(F.count(F.lit(1)).alias("cs_count"))


def editor_label_lookup(store: DataFrame) -> DataFrame:
    """Every distinct lower-cased created_by value with its label and row count."""
    v = F.lower(tag(F.col("tags"), "created_by")).alias("created_by")
    counted = store.groupBy(v).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("created_by", editor_label(F.col("created_by")).alias("label"), "rows")


def host_label_lookup(store: DataFrame) -> DataFrame:
    """Every distinct raw host value with its normalized form, label and row count."""
    counted = store.groupBy(tag(F.col("tags"), "host").alias("host")).agg(F.count(F.lit(1)).alias("rows"))
    normalized = normalize_host(F.col("host"))
    return counted.select("host", normalized.alias("normalized"), host_label(normalized).alias("label"), "rows")


def editor_share_by_month(monthly: DataFrame) -> DataFrame:
    """Each label's share of its month's changesets (months known only)."""
    m = monthly.where(F.col("cs_month").isNotNull())
    totals = m.groupBy("cs_month").agg(F.sum("cs_count").alias("month_total"))
    return m.join(totals, "cs_month").select(
        "cs_month", "created_by", "cs_count", "month_total",
        (F.col("cs_count") / F.col("month_total")).cast("double").alias("share"),
    )


def editor_rank_by_year(clean: DataFrame) -> DataFrame:
    """Per UTC year, editor labels ranked by changesets (ties share a rank)."""
    per = (
        clean.where(F.col("closed_at").isNotNull())
        .groupBy(year_of(F.col("closed_at")).alias("year"), editor_label(F.col("created_by")).alias("created_by"))
        .agg(F.count(F.lit(1)).alias("changesets"))
    )
    w = Window.partitionBy("year").orderBy(F.col("changesets").desc())
    return per.select("year", "created_by", "changesets", F.rank().over(w).cast("int").alias("rank"))


def editor_month_over_month(monthly: DataFrame) -> DataFrame:
    """Change against the same label's count in the preceding calendar month."""
    m = monthly.where(F.col("cs_month").isNotNull()).select("cs_month", "created_by", "cs_count")
    prev = m.select(
        F.add_months(F.col("cs_month"), 1).cast("timestamp").alias("cs_month"),
        "created_by",
        F.col("cs_count").alias("prev_count"),
    )
    joined = m.join(prev, ["cs_month", "created_by"], "left")
    prev_count = F.coalesce(F.col("prev_count"), F.lit(0)).cast("long")
    return joined.select(
        "cs_month", "created_by", "cs_count", prev_count.alias("prev_count"),
        (F.col("cs_count") - prev_count).alias("change"),
    )


def host_editor_matrix(clean: DataFrame) -> DataFrame:
    """Changesets by host label and editor label."""
    return clean.groupBy(
        host_label(F.col("host")).alias("host"), editor_label(F.col("created_by")).alias("created_by")
    ).agg(F.count(F.lit(1)).alias("changesets"))


def split_list(c: Column) -> Column:
    """Distinct non-empty pieces of a ';'-separated list, each trimmed of white space."""
    pieces = F.transform(F.split(c, ";"), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))


def hashtag_counts_by_month(facts: DataFrame) -> DataFrame:
    """Changesets carrying each hashtag, per UTC month of closing."""
    f = facts.where(F.col("closed_at").isNotNull() & F.col("hashtags").isNotNull())
    tags = f.select(month_of(F.col("closed_at")).alias("cs_month"), F.explode(split_list(F.col("hashtags"))).alias("hashtag"))
    return tags.groupBy("cs_month", "hashtag").agg(F.count(F.lit(1)).alias("changesets"))


def imagery_usage_by_year(facts: DataFrame) -> DataFrame:
    """Changesets naming each imagery source, per UTC year of closing."""
    f = facts.where(F.col("closed_at").isNotNull() & F.col("imagery_used").isNotNull())
    pieces = f.select(year_of(F.col("closed_at")).alias("year"), F.explode(split_list(F.col("imagery_used"))).alias("imagery"))
    return pieces.groupBy("year", "imagery").agg(F.count(F.lit(1)).alias("changesets"))


def changeset_duration_by_editor(facts: DataFrame) -> DataFrame:
    """Open time in seconds per editor label: count, mean, exact median, maximum."""
    f = facts.where(F.col("created_at").isNotNull() & F.col("closed_at").isNotNull())
    d = (F.unix_seconds(F.col("closed_at")) - F.unix_seconds(F.col("created_at"))).alias("d")
    per = f.select(editor_label(F.col("created_by")).alias("created_by"), d)
    return per.groupBy("created_by").agg(
        F.count(F.lit(1)).alias("changesets"),
        F.avg("d").alias("avg_duration_s"),
        F.percentile(F.col("d"), F.lit(0.5)).alias("median_duration_s"),
        F.max("d").alias("max_duration_s"),
    )


def edits_percentiles_by_month(facts: DataFrame) -> DataFrame:
    """Per UTC month: changesets, total edits and exact 50/90/99th percentiles of edits."""
    f = facts.where(F.col("closed_at").isNotNull() & (F.col("num_changes") > 0))
    pct = F.percentile(F.col("num_changes"), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    agg = f.groupBy(month_of(F.col("closed_at")).alias("cs_month")).agg(
        F.count(F.lit(1)).alias("changesets"),
        F.sum("num_changes").cast("long").alias("total_changes"),
        pct.alias("p"),
    )
    return agg.select("cs_month", "changesets", "total_changes", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def has_box(df: DataFrame) -> Column:
    """False when all four box values are 0.0 (the store's missing box)."""
    return ~((F.col("min_lat") == 0.0) & (F.col("min_lon") == 0.0) & (F.col("max_lat") == 0.0) & (F.col("max_lon") == 0.0))


def bbox_grid_activity_by_year(facts: DataFrame) -> DataFrame:
    """Changesets and edits per one-degree cell of the box centre, per UTC year."""
    f = facts.where(F.col("closed_at").isNotNull() & has_box(facts))
    cells = f.select(
        year_of(F.col("closed_at")).alias("year"),
        F.floor((F.col("min_lat") + F.col("max_lat")) / 2).cast("int").alias("cell_lat"),
        F.floor((F.col("min_lon") + F.col("max_lon")) / 2).cast("int").alias("cell_lon"),
        "num_changes",
    )
    return cells.groupBy("year", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("changesets"), F.sum("num_changes").cast("long").alias("changes")
    )


def oversized_bbox_changesets(facts: DataFrame) -> DataFrame:
    """Changesets whose box spans more than one degree in either direction."""
    h = F.col("max_lat") - F.col("min_lat")
    w = F.col("max_lon") - F.col("min_lon")
    return facts.where((h > 1.0) | (w > 1.0)).select(
        "id", "uid", editor_label(F.col("created_by")).alias("created_by"), "num_changes",
        h.alias("height_deg"), w.alias("width_deg"),
    )


def anonymous_share_by_year(clean: DataFrame) -> DataFrame:
    """Per UTC year: changesets, anonymous ones (uid <= 0) and their share."""
    c = clean.where(F.col("closed_at").isNotNull())
    agg = c.groupBy(year_of(F.col("closed_at")).alias("year")).agg(
        F.count(F.lit(1)).alias("changesets"),
        F.count(F.when(F.col("uid") <= 0, 1)).alias("anonymous"),
    )
    return agg.withColumn("share", (F.col("anonymous") / F.col("changesets")).cast("double"))


def flagged_ids(store: DataFrame, key: str, value: str = "yes") -> DataFrame:
    """Distinct ids of store rows whose tag ``key`` equals ``value`` after
    trimming white space and ignoring case."""
    v = F.lower(F.regexp_replace(tag(F.col("tags"), key), r"(?U)^\s+|\s+$", ""))
    return store.where(v == value).select("id").distinct()


def bot_activity_by_month(facts_small: DataFrame, bot_ids: DataFrame) -> DataFrame:
    """Per UTC month: all changesets, bot changesets and their edits.

    ``facts_small`` holds id, closed_at and num_changes of the latest version.
    """
    f = facts_small.where(F.col("closed_at").isNotNull())
    marked = f.join(bot_ids.withColumn("_bot", F.lit(True)), "id", "left")
    is_bot = F.col("_bot").isNotNull()
    return marked.groupBy(month_of(F.col("closed_at")).alias("cs_month")).agg(
        F.count(F.lit(1)).alias("changesets"),
        F.count(F.when(is_bot, 1)).alias("bot_changesets"),
        F.coalesce(F.sum(F.when(is_bot, F.col("num_changes"))), F.lit(0)).cast("long").alias("bot_edits"),
    )


def review_requests_by_editor(clean: DataFrame, review_ids: DataFrame) -> DataFrame:
    """Per editor label: changesets, those asking for review, and the share."""
    marked = clean.join(review_ids.withColumn("_rq", F.lit(True)), "id", "left")
    agg = marked.groupBy(editor_label(F.col("created_by")).alias("created_by")).agg(
        F.count(F.lit(1)).alias("changesets"),
        F.count(F.when(F.col("_rq"), 1)).alias("review_requested"),
    )
    return agg.withColumn("share", (F.col("review_requested") / F.col("changesets")).cast("double"))


def host_share_by_month(monthly_hosts_report: DataFrame) -> DataFrame:
    """Each host label's share of its month's changesets (months known only)."""
    m = monthly_hosts_report.where(F.col("cs_month").isNotNull())
    totals = m.groupBy("cs_month").agg(F.sum("cs_count").alias("month_total"))
    return m.join(totals, "cs_month").select(
        "cs_month", "host", "cs_count", "month_total",
        (F.col("cs_count") / F.col("month_total")).cast("double").alias("share"),
    )


def editor_versions_by_month(clean: DataFrame) -> DataFrame:
    """Changesets per UTC month, editor label and raw (lower-cased) editor
    string, with the string's share of its label in that month; follows how
    quickly contributors move to new editor releases."""
    c = clean.where(F.col("closed_at").isNotNull())
    per = c.groupBy(month_of(F.col("closed_at")).alias("cs_month"), F.col("created_by").alias("version")).agg(
        F.count(F.lit(1)).alias("changesets")
    )
    labelled = per.withColumn("created_by", editor_label(F.col("version")))
    totals = labelled.groupBy("cs_month", "created_by").agg(F.sum("changesets").alias("label_total"))
    return labelled.join(totals, ["cs_month", "created_by"]).select(
        "cs_month", "created_by", "version", "changesets",
        (F.col("changesets") / F.col("label_total")).cast("double").alias("share_of_label"),
    )


def latest_with_tag(store: DataFrame, key: str) -> DataFrame:
    """(id, closed_at, <key>) of each id's latest version: chosen as in
    ``clean_changesets`` (latest closing, then created_by, uid, host), with the
    tag value itself as the last tie-break."""
    normalized = normalize_changesets(store.withColumn("_tag", tag(F.col("tags"), key)), extra=("_tag",))
    picked = _pick_latest(
        normalized.select("id", "closed_at", "created_by", "uid", "host", "_tag"),
        ["created_by", "uid", "host", "_tag"],
        ("id", "closed_at", "_tag"),
    )
    return picked.withColumnRenamed("_tag", key)


def locale_share_by_year(facts_locale: DataFrame) -> DataFrame:
    """Changesets per UTC year and editor locale tag (NULL when absent), with
    the locale's share of the year; shows where the mapping community works
    from over time.  Input: latest versions with ``closed_at`` and ``locale``."""
    f = facts_locale.where(F.col("closed_at").isNotNull())
    per = f.groupBy(year_of(F.col("closed_at")).alias("year"), "locale").agg(F.count(F.lit(1)).alias("changesets"))
    totals = per.groupBy("year").agg(F.sum("changesets").alias("year_total"))
    return per.join(totals, "year").select(
        "year", "locale", "changesets", (F.col("changesets") / F.col("year_total")).cast("double").alias("share")
    )


def changeset_area_by_editor(facts_box: DataFrame) -> DataFrame:
    """Per UTC year and editor label: changesets with a box, and the total and
    exact median box area in square degrees; compares local and wide-area
    editing tools.  Missing boxes (all 0.0) are left out.

    Approximate percentiles around the middle first bound the areas that can be
    the median, so only these are ranked, not a whole group.
    """
    f = facts_box.where(F.col("closed_at").isNotNull() & has_box(facts_box))
    area = ((F.col("max_lat") - F.col("min_lat")) * (F.col("max_lon") - F.col("min_lon"))).alias("area")
    per = f.select(year_of(F.col("closed_at")).alias("year"), editor_label(F.col("created_by")).alias("created_by"), area)
    key = ["year", "created_by"]
    groups = per.groupBy(*key).agg(
        F.count(F.lit(1)).alias("changesets"),
        F.sum("area").alias("total_area_deg2"),
        F.percentile_approx("area", [0.4995, 0.5005], 10_000).alias("middle"),
    )
    # One row per year and label is few enough to broadcast.
    near = per.join(F.broadcast(groups), key).where(F.col("area") <= F.col("middle")[1])
    # Areas below the middle only count: they share one NULL, which sorts first.
    values = near.groupBy(*key, "changesets", "total_area_deg2", F.when(F.col("area") >= F.col("middle")[0], F.col("area")).alias("area")).agg(F.count(F.lit(1)).alias("n"))
    ranked = values.withColumn("upto", F.sum("n").over(Window.partitionBy(*key).orderBy("area")))

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") >= rank, F.col("area")))

    half = (F.col("changesets") + 1) / 2
    return ranked.groupBy(*key, "changesets", "total_area_deg2").agg(((at(F.floor(half)) + at(F.ceil(half))) / 2).alias("median_area_deg2"))
