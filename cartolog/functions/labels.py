"""Editor and host labels: the grouping keys of every editor and host report.

The rule tables are data: reports fold them into one ``CASE WHEN`` chain,
which Catalyst simplifies (prefix ``LIKE`` becomes ``StartsWith``) and
code-generates.  Custom rule lists can be passed instead of the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Editor rules: (SQL LIKE patterns, label), tested in this order on the
# lower-cased created_by tag; the first match wins.  '%' is any run of
# characters and '_' any single character, so 'https_all_the_things%' also
# matches 'https-all-the-things'.  'osmμapi.py%' uses the Greek small mu
# (U+03BC), not the micro sign.  'map bulder%' is spelt as the editor sends it.
EDITOR_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("id%",), "iD"),
    (("streetcomplete%",), "StreetComplete"),
    (("josm%",), "JOSM"),
    (("vespucci%",), "Vespucci"),
    (("level0%",), "Level0"),
    (("every door%",), "Every_Door"),
    (("osmapi%",), "osmapi"),
    (("osm.org tags editor",), "Osm_Org_Tags_Editor"),
    (("rapid%",), "Rapid"),
    (("go map%",), "Go_Map"),
    (("%wheelmap.org%",), "wheelmap_org"),
    (("map bulder%",), "Map_bulder"),
    (("maproulette%",), "MapRoulette"),
    (("votre solution de%",), "Votre_Solution"),
    (("%map.osm.wikidata.link%",), "Link_Wikidata_OSM_tool"),
    (("maps.me%",), "MAPS_ME"),
    (("osmand%",), "OsmAnd"),
    (("potlatch%",), "Potlatch"),
    (("osmμapi.py%",), "OSM_api_py"),
    (("organic maps%",), "Organic_Maps"),
    (("b_jazz%", "https_all_the_things%"), "b-jazz"),
    (("osm-revert%",), "osm_revert"),
    (("openstop%",), "OpenStop"),
    (("open mapper%",), "Open_Mapper"),
    (("onwheels%",), "OnWheels"),
    (("osmybiz%",), "OSMyBiz"),
)

DEFAULT_EDITOR = "others"

# Host families: normalized hosts starting with one of these prefixes share
# one label, the prefix with '.' replaced by '_' (except bing.com/mapbuilder).
HOST_FAMILY_PREFIXES: tuple[tuple[str, str], ...] = (
    ("openstreetmap.org", "openstreetmap_org"),
    ("openstreetmap.us", "openstreetmap_us"),
    ("openstreetmap.ie", "openstreetmap_ie"),
    ("rapideditor.org", "rapideditor_org"),
    ("lyft.com", "lyft_com"),
    ("bing.com/mapbuilder", "bing_mapbuilder"),
    ("hotosm.org", "hotosm_org"),
    ("mapbox.com", "mapbox_com"),
    ("teachosm.org", "teachosm_org"),
    ("kyle.kiwi", "kyle_kiwi"),
)


def _matches(c: Column, pattern: str) -> Column:
    if "%" not in pattern and "_" not in pattern:
        return c == F.lit(pattern)
    return c.like(pattern)


def editor_label(
    created_by_lower: Column,
    rules: Sequence[tuple[Sequence[str], str]] = EDITOR_RULES,
    default: str = DEFAULT_EDITOR,
) -> Column:
    """Editor label of a lower-cased created_by value; NULL, empty or unmatched give ``default``."""
    expr = None
    for patterns, label in rules:
        cond = None
        for p in patterns:
            m = _matches(created_by_lower, p)
            cond = m if cond is None else (cond | m)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def normalize_host(host: Column) -> Column:
    """Normalized host: plain-HTTP URLs collapse to 'http_host'; otherwise lower-case
    and remove every 'https://' and then every 'www.'.

    The 'http:' test is case-sensitive and runs before lower-casing.
    """
    cleaned = F.replace(F.replace(F.lower(host), F.lit("https://"), F.lit("")), F.lit("www."), F.lit(""))
    return F.when(host.startswith("http:"), F.lit("http_host")).otherwise(cleaned)


def host_label(normalized: Column) -> Column:
    """Host label of a normalized host: NULL or empty give 'no_data', 'http_host'
    stays, otherwise the text before the first '/'."""
    return (
        F.when(normalized.isNull() | (normalized == ""), F.lit("no_data"))
        .when(normalized == "http_host", F.lit("http_host"))
        .otherwise(F.substring_index(normalized, "/", 1))
    )


def host_family(
    normalized: Column, prefixes: Sequence[tuple[str, str]] = HOST_FAMILY_PREFIXES
) -> Column:
    """Host family label: a known site prefix gives its family, else ``host_label``."""
    expr = None
    for prefix, label in prefixes:
        cond = normalized.startswith(prefix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    plain = host_label(normalized)
    return plain if expr is None else expr.otherwise(plain)
