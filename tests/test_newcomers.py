"""Newcomers, campaigns and report changes on hand-worked, made-up changesets."""

import datetime as dt

from cartolog.operators.changesets import user_first_changeset
from cartolog.operators.newcomers import campaign_outcomes, editor_retention_by_label
from cartolog.operators.report_changes import report_changes
from cartolog.operators.reports import monthly_editors, monthly_hosts

CLEAN = "id bigint, closed_at timestamp, created_by string, uid bigint, host string"


def _day(month, day=1, year=2024):
    return dt.datetime(year, month, day)


def test_retention(spark):
    rows = [
        (1, _day(1), "id 2", 7, None), (2, _day(7), "josm", 7, None),  # back in the sixth month, with another editor
        (3, _day(1), "id 2", 8, None), (4, _day(6), "id 2", 8, None),  # back too early
        (5, _day(3), "id 2", 9, None), (6, _day(2), "josm", 10, None),  # began too late to tell
        (7, _day(7), "josm", 0, None), (8, None, "josm", 11, None),
    ]
    got = {r.created_by: tuple(r)[1:] for r in editor_retention_by_label(spark.createDataFrame(rows, CLEAN)).collect()}
    assert got == {"iD": (3, 2, 1, 0.5), "JOSM": (1, 0, 0, None)}


def test_campaigns(spark):
    rows = [
        (1, _day(1), 7, 5, "#a; #b ;#a"), (2, _day(2), 7, 1, "#a"),  # went on within #a, so outside #b
        (3, _day(1), 8, 2, "#a"), (4, _day(1), 8, 2, None),  # the other changeset is no later
        (5, _day(1), 9, 3, None), (6, _day(3), 9, 4, "#a"),  # not new with #a
        (7, _day(5), 0, 9, "#a"), (8, None, 12, 1, "#a"),
    ]
    df = spark.createDataFrame(rows, "id bigint, closed_at timestamp, uid bigint, num_changes int, hashtags string")
    got = {r.hashtag: tuple(r)[1:] for r in campaign_outcomes(df).collect()}
    assert got == {"#a": (5, 21, _day(1), _day(5), 3, 2, 0), "#b": (1, 5, _day(1), _day(1), 1, 1, 1)}


def test_changes_equal_two_full_builds(spark):
    old = [
        (1, _day(1), "id", 7, "a.org/x"), (2, _day(2), "josm", 7, ""), (3, _day(2), "josm", 8, None), (4, _day(3), "id", 0, None), (5, _day(3), "id", 9, "b.org"),
    ]
    new = [
        (1, _day(4), "id", 7, "a.org/x"),  # closed later, so changeset 2 is now the first of user 7
        (3, _day(2), "josm", 8, None),  # the same again
        (5, None, "id", 9, "b.org"),  # open again
        (6, _day(1), "osmand", 8, "c.org"), (7, _day(1), "id", 0, "c.org"),
    ]
    kept = [row for row in old if row[0] not in {r[0] for r in new}]

    def build(rows):
        clean = spark.createDataFrame(rows, CLEAN)
        return clean, monthly_editors(clean, user_first_changeset(clean)), monthly_hosts(clean)

    clean, *published = build(old)
    _, *rebuilt = build(kept + new)
    expected = {}
    for name, before, after in zip(("monthly_editors", "monthly_hosts"), published, rebuilt, strict=True):
        before, after = ({tuple(r)[:2]: tuple(r)[2:] for r in df.collect()} for df in (before, after))
        nothing = (0, 0) if name == "monthly_editors" else (0,)
        for key in before.keys() | after.keys():
            a, b = before.get(key, nothing), after.get(key, nothing)
            if a != b:
                expected[name, *key] = (a[0], b[0], *((a[1], b[1]) if len(a) == 2 else (None, None)))
    got = report_changes(clean, spark.createDataFrame(new, CLEAN), *published).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected and len(expected) > 8
