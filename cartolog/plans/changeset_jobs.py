"""Jobs over the changeset store: models, monthly reports and user analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartolog.operators import changesets as cs
from cartolog.operators import newcomers as nc
from cartolog.operators import reports as rp
from cartolog.operators import users as us
from cartolog.plans.inputs import Inputs


def normalize_changesets_job(spark: SparkSession, base: str) -> DataFrame:
    """All period files as one normalized table (one row per stored row)."""
    return Inputs(spark, base).normalized


def clean_changesets_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest version of every changeset id."""
    return Inputs(spark, base).clean


def changeset_facts_job(spark: SparkSession, base: str) -> DataFrame:
    """Full-width latest version of every changeset id."""
    return Inputs(spark, base).facts


def user_first_changeset_job(spark: SparkSession, base: str) -> DataFrame:
    """Each registered user's first closed changeset."""
    return Inputs(spark, base).firsts


def user_sequence_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-user numbering of changesets in closing order."""
    return cs.user_sequence(Inputs(spark, base).clean)


def monthly_editors_job(spark: SparkSession, base: str) -> DataFrame:
    """Flagship report: changesets and first changesets per month and editor."""
    i = Inputs(spark, base)
    return rp.monthly_editors(i.clean, i.firsts)


def monthly_hosts_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets per month and host label."""
    return rp.monthly_hosts(Inputs(spark, base).clean)


def monthly_host_families_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets per month and host family."""
    return rp.monthly_host_families(Inputs(spark, base).clean)


def editor_label_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw created_by values with their editor labels."""
    return rp.editor_label_lookup(Inputs(spark, base).store)


def host_label_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw host values with their normalized forms and labels."""
    return rp.host_label_lookup(Inputs(spark, base).store)


def editor_share_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Each editor label's share of its month."""
    return rp.editor_share_by_month(monthly_editors_job(spark, base))


def editor_rank_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Editor labels ranked per year."""
    return rp.editor_rank_by_year(Inputs(spark, base).clean)


def editor_month_over_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Month-over-month change per editor label."""
    return rp.editor_month_over_month(monthly_editors_job(spark, base))


def host_editor_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets by host label and editor label."""
    return rp.host_editor_matrix(Inputs(spark, base).clean)


def hashtag_counts_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets per hashtag and month."""
    i = Inputs(spark, base)
    return rp.hashtag_counts_by_month(rp.latest_columns(i.normalized, ["hashtags"]))


def imagery_usage_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets per imagery source and year."""
    i = Inputs(spark, base)
    return rp.imagery_usage_by_year(rp.latest_columns(i.normalized, ["imagery_used"]))


def changeset_duration_by_editor_job(spark: SparkSession, base: str) -> DataFrame:
    """Open-time statistics per editor label."""
    i = Inputs(spark, base)
    return rp.changeset_duration_by_editor(rp.latest_columns(i.normalized, ["created_at", "created_by"]))


def edits_percentiles_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Edits-per-changeset distribution per month."""
    i = Inputs(spark, base)
    return rp.edits_percentiles_by_month(rp.latest_columns(i.normalized, ["num_changes"]))


def bbox_grid_activity_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets and edits per one-degree cell and year."""
    i = Inputs(spark, base)
    cols = ["num_changes", "min_lat", "min_lon", "max_lat", "max_lon"]
    return rp.bbox_grid_activity_by_year(rp.latest_columns(i.normalized, cols))


def oversized_bbox_changesets_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets whose box spans more than a degree."""
    i = Inputs(spark, base)
    cols = ["uid", "created_by", "num_changes", "min_lat", "min_lon", "max_lat", "max_lon"]
    return rp.oversized_bbox_changesets(rp.latest_columns(i.normalized, cols))


def anonymous_share_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of anonymous changesets per year."""
    return rp.anonymous_share_by_year(Inputs(spark, base).clean)


def bot_activity_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Declared automated edits against all changesets per month."""
    i = Inputs(spark, base)
    return rp.bot_activity_by_month(rp.latest_columns(i.normalized, ["num_changes"]), rp.flagged_ids(i.store, "bot"))


def review_requests_by_editor_job(spark: SparkSession, base: str) -> DataFrame:
    """Review requests per editor label."""
    i = Inputs(spark, base)
    return rp.review_requests_by_editor(i.clean, rp.flagged_ids(i.store, "review_requested"))


def user_activity_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """One profile row per registered contributor."""
    return us.user_activity_summary(Inputs(spark, base).clean)


def user_name_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Display names used by each account."""
    return us.user_name_history(Inputs(spark, base).normalized)


def active_users_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Active users, changesets and anonymous changesets per month."""
    return us.active_users_by_month(Inputs(spark, base).clean)


def new_vs_returning_users_job(spark: SparkSession, base: str) -> DataFrame:
    """Newcomers and returning users per month."""
    return us.new_vs_returning_users(Inputs(spark, base).clean)


def cumulative_contributors_job(spark: SparkSession, base: str) -> DataFrame:
    """Running total of contributors by first month."""
    return us.cumulative_contributors(Inputs(spark, base).clean)


def cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    """Newcomer cohorts and their activity in later months."""
    return us.cohort_retention(Inputs(spark, base).clean)


def user_longest_streak_job(spark: SparkSession, base: str) -> DataFrame:
    """Longest run of consecutive active months per user."""
    return us.user_longest_streak(Inputs(spark, base).clean)


def user_sessions_job(spark: SparkSession, base: str) -> DataFrame:
    """Editing sessions split by an hour of inactivity."""
    return us.user_sessions(Inputs(spark, base).clean)


def top_users_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Ten most active registered users per month."""
    return us.top_users_by_month(Inputs(spark, base).clean)


def editor_switchers_job(spark: SparkSession, base: str) -> DataFrame:
    """First and latest editor of each contributor."""
    return us.editor_switchers(Inputs(spark, base).clean)


def host_share_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Each host label's share of its month."""
    return rp.host_share_by_month(monthly_hosts_job(spark, base))


def editor_versions_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Raw editor strings per month within each editor label."""
    return rp.editor_versions_by_month(Inputs(spark, base).clean)



def locale_share_by_year_job(spark: SparkSession, base: str) -> DataFrame:
    """Changesets per year and editor locale of their latest version."""
    i = Inputs(spark, base)
    return rp.locale_share_by_year(rp.latest_with_tag(i.store, "locale"))


def changeset_area_by_editor_job(spark: SparkSession, base: str) -> DataFrame:
    """Edited area per editor label and year."""
    i = Inputs(spark, base)
    cols = ["created_by", "min_lat", "min_lon", "max_lat", "max_lon"]
    return rp.changeset_area_by_editor(rp.latest_columns(i.normalized, cols))


def editor_retention_by_label_job(spark: SparkSession, base: str) -> DataFrame:
    """Newcomers per first editor and how many are active six months later."""
    return nc.editor_retention_by_label(Inputs(spark, base).clean)


def campaign_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    """Edits, contributors and lasting newcomers of each hashtag campaign."""
    return nc.campaign_outcomes(rp.latest_columns(Inputs(spark, base).normalized, ["uid", "num_changes", "hashtags"]))
