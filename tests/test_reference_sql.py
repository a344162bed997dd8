"""Every job with reference SQL returns what the SQL states, on two table sets."""

import pytest

from cartolog.plans import (
    changeset_jobs,
    entity_jobs,
    entity_reference_sql,
    feature_jobs,
    feature_reference_sql,
    ingest_jobs,
    ingest_reference_sql,
    reference_sql,
    stream_jobs,
)
from tests.frames import diff, duck_rows, duckdb_with_tables, spark_rows

JOB_MODULES = (changeset_jobs, feature_jobs, ingest_jobs, entity_jobs, stream_jobs)
SQL_MODULES = (reference_sql, feature_reference_sql, ingest_reference_sql, entity_reference_sql)


def _pairs():
    jobs = {}
    for mod in JOB_MODULES:
        for name in dir(mod):
            if name.endswith("_job"):
                jobs[name[: -len("_job")]] = getattr(mod, name)
    pairs = []
    for mod in SQL_MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[: -len("_SQL")].lower()
                if query in jobs:
                    pairs.append((query, jobs[query], getattr(mod, name)))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 65


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, data_root, table_set, name, job, sql):
    folder = f"{data_root}/{table_set}"
    con = duckdb_with_tables(folder)
    d = diff(spark_rows(job(spark, folder)), duck_rows(con, sql))
    assert d == "", d
