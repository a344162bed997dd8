"""A small end-to-end case whose results are worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from cartolog.operators import audit as au
from cartolog.operators import changesets as cs
from cartolog.operators import reports as rp

T = dt.datetime
STORE_SCHEMA = (
    "id bigint, created_at timestamp, closed_at timestamp, uid bigint, user string, num_changes int, "
    "min_lat double, min_lon double, max_lat double, max_lon double, tags map<string,string>, filename string"
)


def _row(i, closed, uid, editor, host, fname="p/cs_2024.parquet"):
    tags = {}
    if editor is not None:
        tags["created_by"] = editor
    if host is not None:
        tags["host"] = host
    return (i, closed - dt.timedelta(hours=1), closed, uid, None if uid == 0 else f"u{uid}", 1, 0.0, 0.0, 0.0, 0.0, tags, fname)


# Made-up changesets for the test.
ROWS = [
    _row(1, T(2024, 1, 1, 0, 30), 7, "iD 2.27", "https://www.openstreetmap.org/edit", "p/cs_2023.parquet"),
    _row(1, T(2024, 1, 1, 0, 30), 7, "iD 2.27", "https://www.openstreetmap.org/edit"),
    _row(2, T(2024, 1, 5, 12, 0), 8, "JOSM/1.5", None),
    _row(3, T(2024, 1, 5, 12, 0), 8, "iD 2.27", "http://example.org/"),
    _row(4, T(2024, 1, 9, 10, 5), 0, None, None),
    _row(5, T(2024, 1, 31, 23, 0), 7, "Potlatch 2", None),
    _row(5, T(2024, 2, 1, 1, 0), 7, "JOSM/1.5", None),
]


def _clean(spark):
    store = spark.createDataFrame(ROWS, STORE_SCHEMA)
    return cs.clean_changesets(cs.normalize_changesets(store))


def test_models(spark):
    clean = _clean(spark)
    assert clean.count() == 5
    firsts = cs.user_first_changeset(clean)
    assert sorted(tuple(r) for r in firsts.collect()) == [(7, 1), (8, 2)]
    seq = cs.user_sequence(clean)
    assert sorted(tuple(r) for r in seq.collect()) == [(1, 7, 1), (2, 8, 1), (3, 8, 2), (5, 7, 2)]
    me = rp.monthly_editors(clean, firsts).select(F.month("cs_month"), "created_by", "cs_count", "cs_count_first_cs")
    assert sorted(tuple(r) for r in me.collect()) == [
        (1, "JOSM", 1, 1), (1, "iD", 2, 1), (1, "others", 1, 0), (2, "JOSM", 1, 0),
    ]
    mh = rp.monthly_hosts(clean).select(F.month("cs_month"), "host", "cs_count")
    assert sorted(tuple(r) for r in mh.collect()) == [
        (1, "http_host", 1), (1, "no_data", 2), (1, "openstreetmap.org", 1), (2, "no_data", 1),
    ]


def test_repeated_ids(spark):
    a, b = T(2024, 1, 1), T(2024, 1, 2)
    # Made-up rows: ids and times may be missing, and whole rows may repeat.
    rows = [
        (1, "x", a),
        (2, "x", a), (2, "x", a),
        (3, "x", a), (3, "y", b), (3, "y", None),
        (0, None, None), (0, None, None),
        (None, "x", a), (None, "y", a),
    ]
    schema = "id bigint, filename string, closed_at timestamp"
    found = au.duplicate_id_report(spark.createDataFrame(rows, schema))
    assert found.columns == ["id", "rows", "files", "closings"]
    assert {tuple(r) for r in found.collect()} == {(2, 2, 1, 1), (3, 3, 2, 2), (0, 2, 0, 0), (None, 2, 2, 1)}
    assert au.duplicate_id_report(spark.createDataFrame(rows[:1], schema)).count() == 0
    assert au.duplicate_id_report(spark.createDataFrame([], schema)).count() == 0
