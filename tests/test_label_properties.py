"""Editor and host labels agree with a plain-Python statement of the rules
on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartolog.functions import EDITOR_RULES, editor_label, host_label, normalize_host

PIECES = ["id", "josm", "rapid", "go map", "wheelmap.org", "map.osm.wikidata.link", "osm.org tags editor",
          "b-jazz", "https", "_", "-", "all", "the", "things", "osmμapi.py", "osmµapi.py", "maps.me", " ", "/",
          "http:", "HTTP:", "https://", "www.", "WWW.", "a", "x", "İ", "", "%", ":8080"]
texts = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


def _like(pattern: str, value: str) -> bool:
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, value, flags=re.DOTALL) is not None


def python_editor_label(v):
    if v is None:
        return "others"
    for patterns, label in EDITOR_RULES:
        if any(_like(p, v) for p in patterns):
            return label
    return "others"


def python_host(h):
    if h is None:
        return None, "no_data"
    n = "http_host" if h.startswith("http:") else h.lower().replace("https://", "").replace("www.", "")
    if n == "":
        return n, "no_data"
    if n == "http_host":
        return n, "http_host"
    return n, n.split("/")[0]


@settings(max_examples=20, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_labels_match_python_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    n = normalize_host(F.col("v"))
    rows = df.select("v", editor_label(F.col("v")).alias("e"), n.alias("n"), host_label(n).alias("h")).collect()
    for r in rows:
        assert r.e == python_editor_label(r.v)
        assert (r.n, r.h) == python_host(r.v)
