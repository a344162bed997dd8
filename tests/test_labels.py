"""Editor labels, host normalization and value coercion on hand-written values."""

import pytest
from pyspark.sql import functions as F

from cartolog.functions import double_or_zero, editor_label, host_family, host_label, int_or_zero, normalize_host, parse_utc
from cartolog.functions.tags import tags_from_entries

EDITORS = [
    ("iD 2.27", "iD"),
    ("Idle Importer", "iD"),
    ("JOSM via wheelmap.org", "JOSM"),
    ("MAPS.ME via wheelmap.org", "wheelmap_org"),
    ("Osm.Org Tags Editor", "Osm_Org_Tags_Editor"),
    ("Osm.Org Tags Editor 2", "others"),
    ("Map builder", "others"),
    ("map bulder 1", "Map_bulder"),
    ("https-all-the-things", "b-jazz"),
    ("b-jazz bot", "b-jazz"),
    ("b_jazz-bot", "b-jazz"),
    ("bjazz", "others"),
    ("osmμapi.py 0.3", "OSM_api_py"),
    ("osmµapi.py 0.3", "others"),  # micro sign, not Greek mu
    ("İlkMap 1.2", "others"),
    ("", "others"),
    (None, "others"),
]

HOSTS = [
    ("https://www.openstreetmap.org/edit", "openstreetmap.org/edit", "openstreetmap.org", "openstreetmap_org"),
    ("HTTPS://WWW.RapidEditor.org/edit", "rapideditor.org/edit", "rapideditor.org", "rapideditor_org"),
    ("https://tasks.hotosm.org/projects/1", "tasks.hotosm.org/projects/1", "tasks.hotosm.org", "tasks.hotosm.org"),
    ("https://www.bing.com/mapbuilder/", "bing.com/mapbuilder/", "bing.com", "bing_mapbuilder"),
    ("http://example.org/", "http_host", "http_host", "http_host"),
    ("HTTP://example.org/", "http://example.org/", "http:", "http:"),
    ("https://example.org:8080/id", "example.org:8080/id", "example.org:8080", "example.org:8080"),
    ("https://awww.example.org", "aexample.org", "aexample.org", "aexample.org"),
    ("/edit", "/edit", "", ""),
    ("", "", "no_data", "no_data"),
    (None, None, "no_data", "no_data"),
]


def test_editor_labels(spark):
    df = spark.createDataFrame([(v,) for v, _ in EDITORS], "v string")
    got = [r[0] for r in df.select(editor_label(F.lower("v"))).collect()]
    assert got == [label for _, label in EDITORS]


def test_hosts(spark):
    df = spark.createDataFrame([(h[0],) for h in HOSTS], "h string")
    n = normalize_host(F.col("h"))
    got = [tuple(r) for r in df.select(n, host_label(n), host_family(n)).collect()]
    assert got == [h[1:] for h in HOSTS]


@pytest.mark.parametrize(
    "text,expected",
    [(" 7 ", 7), ("x123", 0), (None, 0), ("n/a", 0), ("1.5", 0), ("99999999999999999999", 0), ("-3", -3)],
)
def test_int_or_zero(spark, text, expected):
    assert spark.range(1).select(int_or_zero(F.lit(text).cast("string"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [("52.1", 52.1), ("52,1", 0.0), (None, 0.0), (" -1e2 ", -100.0), ("abc", 0.0)])
def test_double_or_zero(spark, text, expected):
    assert spark.range(1).select(double_or_zero(F.lit(text).cast("string"))).first()[0] == expected


def test_parse_utc(spark):
    row = spark.range(1).select(
        parse_utc(F.lit("2024-01-01T00:30:00Z")).alias("ok"),
        parse_utc(F.lit("2024/01/01 00:30:00Z")).alias("slash"),
        parse_utc(F.lit("2023-02-30T00:00:00Z")).alias("no_day"),
    ).first()
    assert str(row.ok) == "2024-01-01 00:30:00"
    assert row.slash is None and row.no_day is None


def test_tags_later_duplicate_wins(spark):
    df = spark.createDataFrame(
        [([("a", "1"), ("b", "2"), ("a", "3"), (None, "x")],), (None,), ([],)],
        "e array<struct<_k:string,_v:string>>",
    )
    got = [r[0] for r in df.select(tags_from_entries(F.col("e"))).collect()]
    assert got == [{"b": "2", "a": "3"}, {}, {}]
