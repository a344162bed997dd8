"""Jobs over map features (GeoJSON lines) and their changesets, plus store
audits, sketches and the quality gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartolog.operators import approx as ax
from cartolog.operators import audit as au
from cartolog.operators import features as ft
from cartolog.operators import quality as qa
from cartolog.operators.reports import latest_columns
from cartolog.operators.wkb import geojson_to_wkb
from cartolog.plans.build import publish, publish_summary
from cartolog.plans.inputs import Inputs
from cartolog.session import run_dir
from cartolog.sources import features as fs


def _features(i: Inputs) -> DataFrame:
    return fs.features_from_lines(i.table("feature_lines"))


def features_from_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid feature lines as a feature table (unreadable lines quarantined)."""
    return _features(Inputs(spark, base))


def quarantined_feature_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Feature lines that are not readable features."""
    return fs.quarantined_lines(Inputs(spark, base).table("feature_lines"))


def amenity_editors_job(spark: SparkSession, base: str) -> DataFrame:
    """Each amenity feature with its changeset's editor label and flags."""
    i = Inputs(spark, base)
    return ft.amenity_editors(_features(i), i.clean)


def orphan_feature_changesets_job(spark: SparkSession, base: str) -> DataFrame:
    """Features with a missing or unknown changeset, per element type."""
    i = Inputs(spark, base)
    return ft.orphan_feature_changesets(_features(i), i.clean)


def feature_tag_key_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Features per tag key."""
    return ft.feature_tag_key_counts(_features(Inputs(spark, base)))


def amenity_type_by_editor_job(spark: SparkSession, base: str) -> DataFrame:
    """Amenities per amenity value and editor label."""
    i = Inputs(spark, base)
    return ft.amenity_type_by_editor(ft.amenity_rows(_features(i), i.clean))


def opening_hours_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of amenities with opening hours per amenity value."""
    i = Inputs(spark, base)
    return ft.opening_hours_coverage(ft.amenity_rows(_features(i), i.clean))


def amenities_by_changeset_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Amenities per month their changeset closed and editor label."""
    i = Inputs(spark, base)
    return ft.amenities_by_changeset_month(ft.amenity_rows(_features(i), i.clean))


def geojson_to_wkb_job(spark: SparkSession, base: str) -> DataFrame:
    """Each valid feature's geometry as WKB."""
    i = Inputs(spark, base)
    g = fs.feature_geometries(i.table("feature_lines"))
    return g.select(
        "line_no",
        F.get_json_object("geometry", "$.type").alias("geom_type"),
        geojson_to_wkb(F.col("geometry")).alias("wkb"),
    )


def quality_gate_job(spark: SparkSession, base: str) -> DataFrame:
    """Violations of the seven data assertions."""
    i = Inputs(spark, base)
    return qa.quality_gate(i.normalized, i.clean, i.firsts, ft.amenity_editors(_features(i), i.clean))


def rows_per_file_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows per period file of the store."""
    return au.rows_per_file(Inputs(spark, base).store)


def duplicate_id_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Ids stored more than once."""
    return au.duplicate_id_report(Inputs(spark, base).normalized)


def period_boundary_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Ids stored in several period files and whether the copies agree."""
    return au.period_boundary_copies(Inputs(spark, base).store)


def approx_active_users_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users per month."""
    return ax.approx_active_users_by_month(Inputs(spark, base).clean)


def approx_edits_quantiles_by_editor_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate edit percentiles per editor label."""
    i = Inputs(spark, base)
    return ax.approx_edits_quantiles_by_editor(latest_columns(i.normalized, ["created_by", "num_changes"]))


def approx_top_hashtags_job(spark: SparkSession, base: str) -> DataFrame:
    """Twenty most used hashtags."""
    i = Inputs(spark, base)
    return ax.approx_top_hashtags(latest_columns(i.normalized, ["hashtags"]))


def stratified_changeset_sample_job(spark: SparkSession, base: str) -> DataFrame:
    """One-percent sample per editor label, seeded."""
    return ax.stratified_changeset_sample(Inputs(spark, base).clean)


def publish_reports_job(spark: SparkSession, base: str) -> DataFrame:
    """Full build, checks and CSV export into a fresh folder; one row per report."""
    root = run_dir(spark, "publish")
    result = publish(spark, base, f"{root}/warehouse", f"{root}/reports")
    return publish_summary(spark, result)


def amenity_last_edit_age_job(spark: SparkSession, base: str) -> DataFrame:
    """Days since each amenity's last changeset closed, against the newest changeset."""
    i = Inputs(spark, base)
    return ft.amenity_last_edit_age(ft.amenity_rows(_features(i), i.clean), i.clean)
