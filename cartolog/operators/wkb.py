"""GeoJSON geometry to OGC well-known binary (little-endian, two dimensions).

Spark has no geometry constructor for GeoJSON, so the encoding is a vectorized
pandas UDF: Arrow hands it a batch of geometry texts and it packs bytes with
``struct``; the rest of the job stays in the JVM.
"""

from __future__ import annotations

import json
import struct

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

WKB_TYPES = {
    "Point": 1,
    "LineString": 2,
    "Polygon": 3,
    "MultiPoint": 4,
    "MultiLineString": 5,
    "MultiPolygon": 6,
}


def _points(coords) -> bytes:
    out = [struct.pack("<I", len(coords))]
    out += [struct.pack("<dd", float(p[0]), float(p[1])) for p in coords]
    return b"".join(out)


def _rings(rings) -> bytes:
    return struct.pack("<I", len(rings)) + b"".join(_points(r) for r in rings)


def encode_geometry(geom: dict) -> bytes | None:
    """WKB bytes of one GeoJSON geometry dictionary; None for other types."""
    kind = geom.get("type")
    c = geom.get("coordinates")
    code = WKB_TYPES.get(kind)
    if code is None or c is None:
        return None
    head = struct.pack("<BI", 1, code)
    if kind == "Point":
        return head + struct.pack("<dd", float(c[0]), float(c[1]))
    if kind == "LineString":
        return head + _points(c)
    if kind == "Polygon":
        return head + _rings(c)
    if kind == "MultiPoint":
        return head + struct.pack("<I", len(c)) + b"".join(struct.pack("<BIdd", 1, 1, float(p[0]), float(p[1])) for p in c)
    if kind == "MultiLineString":
        return head + struct.pack("<I", len(c)) + b"".join(struct.pack("<BI", 1, 2) + _points(l) for l in c)
    return head + struct.pack("<I", len(c)) + b"".join(struct.pack("<BI", 1, 3) + _rings(p) for p in c)


def _encode_text(text: str | None) -> bytes | None:
    if text is None:
        return None
    try:
        return encode_geometry(json.loads(text))
    except (ValueError, TypeError, IndexError, KeyError, AttributeError):
        return None


@F.pandas_udf(BinaryType())
def _wkb_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_encode_text)


def geojson_to_wkb(geometry_json: Column) -> Column:
    """WKB of a GeoJSON geometry text; NULL when it cannot be encoded."""
    return _wkb_udf(geometry_json)
