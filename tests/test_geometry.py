"""Way classification, ring assembly, WKB and road components on hand-made entities."""

import random
import struct

from pyspark.sql import functions as F
from cartolog.operators.graph import road_network_components
from cartolog.operators.wkb import encode_geometry, geojson_to_wkb

WAY_SCHEMA = "id bigint, changeset bigint, tags map<string,string>, refs array<bigint>"
NODE_SCHEMA = "id bigint, changeset bigint, lon double, lat double, tags map<string,string>"
REL_SCHEMA = "id bigint, changeset bigint, tags map<string,string>, members array<struct<type:string,ref:bigint,role:string>>"


def _square(x0, y0, s, first_id):
    pts = [(x0, y0), (x0 + s, y0), (x0 + s, y0 + s), (x0, y0 + s)]
    return [(first_id + k, 1, float(x), float(y), {}) for k, (x, y) in enumerate(pts)]


def test_wkb(spark):
    assert encode_geometry({"type": "Point", "coordinates": [1.5, 2.5]}) == struct.pack("<BIdd", 1, 1, 1.5, 2.5)
    poly = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}
    assert encode_geometry(poly)[:13] == struct.pack("<BIII", 1, 3, 1, 4)
    df = spark.createDataFrame([('{"type":"LineString","coordinates":[[0,0],[1,2]]}',), ("not json",)], "g string")
    got = [r[0] for r in df.select(geojson_to_wkb(F.col("g"))).collect()]
    assert got[0] == struct.pack("<BII", 1, 2, 2) + struct.pack("<dddd", 0, 0, 1, 2) and got[1] is None


def test_road_components_against_union_find(spark):
    rng = random.Random(3)
    ways = []
    for w in range(1, 400):
        refs = [rng.randrange(1, 900) for _ in range(rng.randrange(1, 4))]
        tags = {"highway": "residential"} if w % 5 else {"building": "yes"}
        ways.append((w, 1, tags, refs))
    df = spark.createDataFrame(ways, WAY_SCHEMA)
    got = {r.way_id: (r.component_id, r.component_ways) for r in road_network_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_node = {}
    roads = [w for w in ways if "highway" in w[2]]
    for w, _, _, refs in roads:
        find(w)
        for n in refs:
            if n in by_node:
                a, b = find(w), find(by_node[n])
                parent[max(a, b)] = min(a, b)
            else:
                by_node[n] = w
    groups = {}
    for w, *_ in roads:
        groups.setdefault(find(w), []).append(w)
    want = {w: (min(g), len(g)) for g in groups.values() for w in g}
    assert got == want
