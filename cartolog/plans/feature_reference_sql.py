"""Reference SQL (DuckDB dialect) for the feature jobs, audits and quality gate.

See ``reference_sql`` for the conventions; tables are registered as views
under their own names.
"""

from __future__ import annotations

from cartolog.plans.reference_sql import _CLEAN, _FIRSTS, _NORMALIZED, _editor_case

_FEATURES = """
body AS (
  SELECT line_no, CASE WHEN starts_with(line, chr(30)) THEN substr(line, 2) ELSE line END AS b FROM feature_lines
),
valid AS (
  SELECT line_no, b FROM body
  WHERE json_valid(b) AND json_type(b) = 'OBJECT' AND json_type(b, '$.properties') = 'OBJECT'
),
features AS (
  SELECT line_no, TRY_CAST(m['@changeset'] AS BIGINT) AS changeset_id, m['@type'] AS osm_type, m AS tags
  FROM (SELECT line_no, CAST(json_extract(b, '$.properties') AS MAP(VARCHAR, VARCHAR)) AS m FROM valid)
)"""

_AMENITIES = f"""
amen AS (
  SELECT f.changeset_id, f.osm_type, {_editor_case('c.created_by')} AS created_by,
         map_contains(f.tags, 'shop') AS is_shop, map_contains(f.tags, 'opening_hours') AS has_opening_hours,
         f.tags['amenity'] AS amenity, c.id IS NOT NULL AS known, c.closed_at
  FROM features f LEFT JOIN clean c ON f.changeset_id = c.id
  WHERE map_contains(f.tags, 'amenity')
)"""

_ALL = f"WITH {_NORMALIZED}, {_CLEAN}, {_FIRSTS}, {_FEATURES}, {_AMENITIES}"

FEATURES_FROM_LINES_SQL = f"WITH {_FEATURES} SELECT * FROM features"

AMENITY_EDITORS_SQL = f"{_ALL} SELECT changeset_id, osm_type, created_by, is_shop, has_opening_hours FROM amen"

ORPHAN_FEATURE_CHANGESETS_SQL = f"""{_ALL}
SELECT osm_type, reason, count(*) AS features FROM (
  SELECT f.osm_type, CASE WHEN f.changeset_id IS NULL THEN 'missing' ELSE 'unknown' END AS reason
  FROM features f WHERE f.changeset_id IS NULL OR f.changeset_id NOT IN (SELECT id FROM clean WHERE id IS NOT NULL))
GROUP BY ALL"""

FEATURE_TAG_KEY_COUNTS_SQL = f"""WITH {_FEATURES}
SELECT k AS tag_key, count(*) AS features, count(*) FILTER (WHERE v IS NULL) AS with_null FROM (
  SELECT unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM features)
WHERE NOT starts_with(k, '@') GROUP BY k"""

AMENITY_TYPE_BY_EDITOR_SQL = f"""{_ALL}
SELECT amenity, created_by, count(*) AS amenities, count(*) FILTER (WHERE is_shop) AS shops,
       count(*) FILTER (WHERE has_opening_hours) AS with_hours FROM amen GROUP BY ALL"""

OPENING_HOURS_COVERAGE_SQL = f"""{_ALL}
SELECT amenity, count(*) AS amenities, count(*) FILTER (WHERE has_opening_hours) AS with_hours,
       (count(*) FILTER (WHERE has_opening_hours)) / count(*) AS share FROM amen GROUP BY ALL"""

AMENITIES_BY_CHANGESET_MONTH_SQL = f"""{_ALL}
SELECT date_trunc('month', closed_at) AS cs_month, created_by, count(*) AS amenities,
       count(*) FILTER (WHERE is_shop) AS shops FROM amen WHERE known GROUP BY ALL"""

QUALITY_GATE_SQL = f"""{_ALL}
SELECT 'normalized_id_not_null' AS check_name, (SELECT count(*) FROM normalized WHERE id IS NULL) AS failures
UNION ALL SELECT 'clean_id_not_null', (SELECT count(*) FROM clean WHERE id IS NULL)
UNION ALL SELECT 'clean_id_unique', (SELECT count(*) FROM (SELECT id FROM clean WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'first_uid_not_null', (SELECT count(*) FROM firsts WHERE uid IS NULL)
UNION ALL SELECT 'first_uid_unique', (SELECT count(*) FROM (SELECT uid FROM firsts WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) > 1))
UNION ALL SELECT 'amenity_changeset_id_not_null', (SELECT count(*) FROM amen WHERE changeset_id IS NULL)
UNION ALL SELECT 'amenity_has_shop', CASE WHEN EXISTS (SELECT 1 FROM amen WHERE is_shop) THEN 0 ELSE 1 END"""

DUPLICATE_ID_REPORT_SQL = f"""WITH {_NORMALIZED}
SELECT id, count(*) AS rows, count(DISTINCT filename) AS files, count(DISTINCT closed_at) AS closings
FROM normalized GROUP BY id HAVING count(*) >= 2"""

ROWS_PER_FILE_AUDIT_SQL = """
SELECT regexp_replace(filename, '^.*/', '') AS filename, count(*) AS cnt FROM changesets GROUP BY 1 ORDER BY 1"""

PERIOD_BOUNDARY_COPIES_SQL = """
WITH r AS (
  SELECT id, regexp_replace(filename, '^.*/', '') AS file,
         (created_at, closed_at, uid, "user", num_changes, min_lat, min_lon, max_lat, max_lon,
          list_sort(map_entries(tags))) AS row
  FROM changesets)
SELECT id, list_sort(list_distinct(list(file))) AS files, count(DISTINCT row) = 1 AS identical
FROM r GROUP BY id HAVING count(DISTINCT file) >= 2"""

APPROX_ACTIVE_USERS_EXACT_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT date_trunc('month', closed_at) AS cs_month, count(DISTINCT uid) FILTER (WHERE uid > 0) AS users, count(*) AS changesets
FROM clean WHERE closed_at IS NOT NULL GROUP BY ALL"""

QUARANTINED_FEATURE_LINES_SQL = """
WITH body AS (
  SELECT line_no, line, CASE WHEN starts_with(line, chr(30)) THEN substr(line, 2) ELSE line END AS b FROM feature_lines
)
SELECT line_no, line FROM body
WHERE NOT CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' AND coalesce(json_type(b, '$.properties') = 'OBJECT', false)
              ELSE false END"""

PUBLISH_REPORTS_SQL = f"""{_ALL},
checks AS ({QUALITY_GATE_SQL.split(_ALL, 1)[1]}),
ok AS (SELECT bool_and(failures = 0) AS exported FROM checks),
monthly_editors AS (
  SELECT date_trunc('month', closed_at), {_editor_case('c.created_by')}, count(*)
  FROM clean c GROUP BY ALL),
monthly_hosts AS (
  SELECT date_trunc('month', closed_at), CASE WHEN host IS NULL OR host = '' THEN 'no_data'
         WHEN host = 'http_host' THEN 'http_host' ELSE split_part(host, '/', 1) END, count(*)
  FROM clean GROUP BY ALL)
SELECT 'amenity_editors' AS report, (SELECT exported FROM ok) AS exported, (SELECT count(*) FROM amen) AS rows
UNION ALL SELECT 'monthly_editors', (SELECT exported FROM ok), (SELECT count(*) FROM monthly_editors)
UNION ALL SELECT 'monthly_hosts', (SELECT exported FROM ok), (SELECT count(*) FROM monthly_hosts)"""

AMENITY_LAST_EDIT_AGE_SQL = f"""{_ALL}
SELECT changeset_id, osm_type, amenity, created_by, closed_at,
       floor((epoch((SELECT max(closed_at) FROM clean)) - epoch(closed_at)) / 86400)::BIGINT AS age_days
FROM amen WHERE known AND closed_at IS NOT NULL"""
