"""Reference SQL (DuckDB dialect) for the decoded-extract jobs."""

from __future__ import annotations

from cartolog.plans.reference_sql import _CLEAN, _NORMALIZED, _editor_case

_FILTER = "map_from_entries(list_filter(map_entries(tags), lambda e: e.key NOT IN ('created_by', 'source')))"

_ENTITIES = f"""
entities AS (
  SELECT 'node' AS osm_type, id, changeset, {_FILTER} AS tags FROM osm_nodes
  UNION ALL SELECT 'way', id, changeset, {_FILTER} FROM osm_ways
  UNION ALL SELECT 'relation', id, changeset, {_FILTER} FROM osm_relations
)"""

FILTER_ENTITY_TAGS_SQL = f"WITH {_ENTITIES} SELECT osm_type, id, tags, cardinality(tags) > 0 AS has_tags FROM entities"

CLASSIFY_WAYS_SQL = f"""
WITH w AS (
  SELECT id AS way_id, {_FILTER} AS t, len(refs) >= 1 AND refs[1] = refs[-1] AS is_closed FROM osm_ways
), f AS (SELECT * FROM w WHERE cardinality(t) > 0),
c AS (
  SELECT *,
    map_contains(t, 'highway') OR map_contains(t, 'barrier') OR coalesce(t['natural'] = 'coastline', false) AS lin,
    map_contains(t, 'aeroway') OR map_contains(t, 'amenity') OR map_contains(t, 'building') OR map_contains(t, 'landuse')
      OR map_contains(t, 'leisure') OR map_contains(t, 'man_made')
      OR (map_contains(t, 'natural') AND coalesce(t['natural'] <> 'coastline', true))
      OR coalesce(t['waterway'] = 'riverbank', false) AS ar,
    coalesce(t['area'] = 'yes', false) AS ay, coalesce(t['area'] = 'no', false) AS an
  FROM f)
SELECT way_id, is_closed,
  CASE WHEN NOT is_closed THEN true WHEN ay THEN false WHEN an THEN true ELSE lin END AS is_line,
  CASE WHEN NOT is_closed THEN false WHEN ay THEN true WHEN an THEN false ELSE ar END AS is_area
FROM c"""

_GEOMETRY = """
refs AS (SELECT id AS way_id, len(refs) AS n, unnest(refs) AS ref, generate_subscripts(refs, 1) AS pos FROM osm_ways),
resolved AS (SELECT r.way_id, r.n, r.pos, nd.lon, nd.lat FROM refs r JOIN osm_nodes nd ON nd.id = r.ref),
geo AS (
  SELECT way_id, any_value(n)::INT AS points, list({'lon': lon, 'lat': lat} ORDER BY pos) AS coords
  FROM resolved GROUP BY way_id HAVING count(*) = any_value(n)
)"""

ASSEMBLE_WAY_GEOMETRY_SQL = f"WITH {_GEOMETRY} SELECT * FROM geo"

WAY_LENGTHS_SQL = f"""WITH {_GEOMETRY},
seg AS (
  SELECT way_id, unnest(generate_series(2, greatest(len(coords), 1))) AS i, coords FROM geo
),
d AS (
  SELECT way_id,
    CASE WHEN i <= len(coords) THEN
      2 * 6371008.8 * asin(sqrt(least(1.0,
        pow(sin(radians(coords[i].lat - coords[i - 1].lat) / 2), 2)
        + cos(radians(coords[i - 1].lat)) * cos(radians(coords[i].lat))
          * pow(sin(radians(coords[i].lon - coords[i - 1].lon) / 2), 2))))
    ELSE 0 END AS m
  FROM seg
)
SELECT g.way_id, w.tags['highway'] AS highway, coalesce(sum(d.m), 0.0) AS length_m
FROM geo g JOIN osm_ways w ON w.id = g.way_id LEFT JOIN d ON d.way_id = g.way_id
GROUP BY g.way_id, w.tags['highway']"""

DANGLING_REFERENCES_SQL = """
WITH r AS (
  SELECT 'way' AS osm_type, id, 'node' AS member_type, unnest(refs) AS ref FROM osm_ways
  UNION ALL
  SELECT 'relation', id, m.type, m.ref FROM (SELECT id, unnest(members) AS m FROM osm_relations)
), known AS (
  SELECT 'node' AS t, id FROM osm_nodes UNION ALL SELECT 'way', id FROM osm_ways UNION ALL SELECT 'relation', id FROM osm_relations
)
SELECT osm_type, id, member_type, ref, count(*)::INT AS occurrences FROM r
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.t = r.member_type AND k.id = r.ref)
GROUP BY ALL"""

UNTAGGED_ORPHAN_NODES_SQL = f"""
SELECT id, changeset, lon, lat FROM osm_nodes n
WHERE cardinality({_FILTER}) = 0
  AND id NOT IN (SELECT unnest(refs) FROM osm_ways)
  AND id NOT IN (SELECT m.ref FROM (SELECT unnest(members) AS m FROM osm_relations) WHERE m.type = 'node')"""

NODE_DENSITY_GRID_SQL = f"""
SELECT floor(lat * 10)::INT AS cell_lat, floor(lon * 10)::INT AS cell_lon, count(*) AS nodes,
       count(*) FILTER (WHERE cardinality({_FILTER}) > 0) AS tagged_nodes
FROM osm_nodes GROUP BY ALL"""

ENTITY_AMENITY_EDITORS_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}, {_ENTITIES}
SELECT e.osm_type, e.id, e.changeset AS changeset_id, {_editor_case('c.created_by')} AS created_by,
       map_contains(e.tags, 'shop') AS is_shop, map_contains(e.tags, 'opening_hours') AS has_opening_hours
FROM entities e LEFT JOIN clean c ON c.id = e.changeset
WHERE map_contains(e.tags, 'amenity')"""

ROAD_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE roads AS (SELECT id, refs FROM osm_ways WHERE map_contains(tags, 'highway')),
uses AS (SELECT DISTINCT id AS way, unnest(refs) AS node FROM roads),
edges AS (SELECT DISTINCT a.way AS src, b.way AS dst FROM uses a JOIN uses b ON a.node = b.node),
reach(way, comp) AS (
  SELECT id, id FROM roads
  UNION
  SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.way
),
labelled AS (SELECT way, min(comp) AS component_id FROM reach GROUP BY way)
SELECT way AS way_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_ways FROM labelled"""

# Open member ways close into rings when every node at their ends is an end an even number of times.
EXPORT_RULES = """
broken AS (SELECT DISTINCT id FROM (SELECT id, unnest(refs) AS ref FROM osm_ways) WHERE ref NOT IN (SELECT id FROM osm_nodes)),
way_members AS (
  SELECT r.id AS relation_id, w.id AS way_id, w.refs[1] AS a, w.refs[-1] AS b, w.id IN (SELECT id FROM broken) AS broken
  FROM (SELECT id, unnest(members) AS m FROM osm_relations) r LEFT JOIN osm_ways w ON w.id = r.m.ref WHERE r.m.type = 'way'),
ends AS (SELECT relation_id, a AS node FROM way_members WHERE a <> b UNION ALL SELECT relation_id, b FROM way_members WHERE a <> b),
odd AS (SELECT DISTINCT relation_id FROM (SELECT relation_id FROM ends GROUP BY relation_id, node HAVING count(*) % 2 = 1)),
relation_reasons AS (
  SELECT id, changeset, tags, CASE
    WHEN coalesce(tags['type'], '') NOT IN ('multipolygon', 'boundary') THEN 'other_type'
    WHEN id NOT IN (SELECT relation_id FROM way_members) THEN 'no_way'
    WHEN id IN (SELECT relation_id FROM way_members WHERE way_id IS NULL) THEN 'missing_way'
    WHEN id IN (SELECT relation_id FROM way_members WHERE broken) THEN 'missing_node'
    WHEN id IN (SELECT relation_id FROM odd) THEN 'open_ring' END AS reason
  FROM osm_relations)"""

ENTITIES_WITHOUT_FEATURE_SQL = f"""
WITH classes AS ({CLASSIFY_WAYS_SQL}), {EXPORT_RULES}
SELECT 'way' AS osm_type, w.id, w.changeset, CASE WHEN w.id IN (SELECT id FROM broken) THEN 'missing_node' ELSE 'no_class' END AS reason
FROM osm_ways w JOIN classes c ON c.way_id = w.id WHERE w.id IN (SELECT id FROM broken) OR NOT (c.is_line OR c.is_area)
UNION ALL
SELECT 'relation', id, changeset, reason FROM relation_reasons
WHERE reason IS NOT NULL AND len(list_filter(map_keys(tags), lambda k: k NOT IN ('created_by', 'source'))) > 0"""
