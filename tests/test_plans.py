"""Physical plans: the changeset reports run without Python, read only the
columns they need, and broadcast only the period manifest."""

import re

import pytest
from cartolog.plans import changeset_jobs, feature_jobs, ingest_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        changeset_jobs.monthly_editors_job,
        changeset_jobs.monthly_hosts_job,
        changeset_jobs.user_sequence_job,
        changeset_jobs.user_sessions_job,
        feature_jobs.amenity_editors_job,
        feature_jobs.quality_gate_job,
    ],
)
def test_no_python_in_changeset_path(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_is_pruned(spark, sf001):
    plan = _plan(changeset_jobs.monthly_editors_job(spark, sf001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans
    for line in scans:
        for unused in ("min_lat", "max_lon", "num_changes", "created_at", "user#", "filename"):
            assert unused not in line, line


def test_only_manifest_is_broadcast(spark, sf001):
    df = ingest_jobs.changesets_in_window_job(spark, sf001)
    assert "BroadcastExchange" not in _plan(df)
    plan = _plan(ingest_jobs.build_sample_windows_job(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan
    for part in plan.split("BroadcastExchange")[1:]:
        assert "period_manifest" in part.split("FileScan")[1][:400] or "LocalTableScan" in part[:2000]


def test_only_rows_of_repeated_ids_are_counted_distinct(spark, sf001):
    plan = _plan(feature_jobs.duplicate_id_report_job(spark, sf001))
    # Expand multiplies the rows for the distinct counts, so the join must come before it.
    multiplied = plan.split("Expand")
    assert len(multiplied) == 2 and "SortMergeJoin" in multiplied[1], plan
    assert "BroadcastExchange" not in plan, plan
