"""Reference SQL (DuckDB dialect) for the ingest and period jobs.

DuckDB has no XML reader, so the reference parses each element with regular
expressions: the attributes of the opening tag and the ``<tag k v/>``
children, with entity references and attribute white space normalized as an
XML parser does.  It states what the Spark jobs, which use a real XML
parser, must return.
"""

from __future__ import annotations

from cartolog.plans import reference_sql as ref


def _unescape(x: str) -> str:
    normalized = f"regexp_replace({x}, '[\\t\\r\\n]', ' ', 'g')"
    steps = normalized
    for ent, ch in (("&#10;", "chr(10)"), ("&#xa;", "chr(10)"), ("&lt;", "'<'"), ("&gt;", "'>'"),
                    ("&quot;", "'\"'"), ("&apos;", "''''"), ("&amp;", "'&'")):
        steps = f"replace({steps}, '{ent}', {ch})"
    return steps


_ATTRS = ("id", "created_at", "closed_at", "user", "uid", "num_changes", "min_lat", "min_lon", "max_lat", "max_lon")


def _attr(name: str) -> str:
    extract = f"regexp_extract(head, '(^|\\s){name}=\"([^\"]*)\"', 2)"
    return f"CASE WHEN regexp_matches(head, '(^|\\s){name}=\"') THEN {_unescape(extract)} END"


_INT = "(CASE WHEN regexp_full_match({x}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({x}) AS {t}) END)"
_DEC = "(CASE WHEN regexp_full_match({x}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"
_TS_OK = "(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') AND TRY_STRPTIME({x}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL)"
_TS = "(CASE WHEN " + _TS_OK + " THEN TRY_STRPTIME({x}, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP END)"

_RAW = f"""
heads AS (
  SELECT seq, pos, element,
         regexp_extract(element, '^\\s*<changeset((\\s+[\\w:]+="[^"]*")*)', 1) AS head,
         regexp_extract_all(element, '<tag\\s+k="([^"]*)"\\s+v="([^"]*)"\\s*/>', 1) AS tk,
         regexp_extract_all(element, '<tag\\s+k="([^"]*)"\\s+v="([^"]*)"\\s*/>', 2) AS tv
  FROM changeset_feed
),
raw AS (
  SELECT seq, pos, element, {", ".join(_attr(a) + " AS " + a + "_t" for a in _ATTRS)},
         list_transform(tk, lambda k: {_unescape('k')}) AS keys,
         list_transform(tv, lambda v: {_unescape('v')}) AS vals
  FROM heads
),
typed AS (
  SELECT seq, pos, element,
         coalesce({_INT.format(x='id_t', t='BIGINT')}, 0) AS id,
         {_TS.format(x='created_at_t')} AS created_at,
         {_TS.format(x='closed_at_t')} AS closed_at,
         coalesce({_INT.format(x='uid_t', t='BIGINT')}, 0) AS uid,
         user_t AS "user",
         coalesce({_INT.format(x='num_changes_t', t='INTEGER')}, 0) AS num_changes,
         {", ".join(f"coalesce({_DEC.format(x=b + '_t')}, 0.0) AS {b}" for b in ("min_lat", "min_lon", "max_lat", "max_lon"))},
         map(list_transform(list_filter(generate_series(1, len(keys)), lambda i: NOT list_contains(keys[i + 1:], keys[i])), lambda i: keys[i]),
             list_transform(list_filter(generate_series(1, len(keys)), lambda i: NOT list_contains(keys[i + 1:], keys[i])), lambda i: vals[i])) AS tags,
         (created_at_t IS NOT NULL AND NOT {_TS_OK.format(x='created_at_t')})
           OR (closed_at_t IS NOT NULL AND NOT {_TS_OK.format(x='closed_at_t')}) AS quarantined,
         id_t, uid_t, num_changes_t, min_lat_t, min_lon_t, max_lat_t, max_lon_t, created_at_t, closed_at_t, keys
  FROM raw
)"""

_COLS = 'id, created_at, closed_at, uid, "user", num_changes, min_lat, min_lon, max_lat, max_lon'

_PERIODS = """
periods AS (
  SELECT manifest, regexp_replace(regexp_replace(output_file_bz2, '^cs_', ''), '\\.osm\\.bz2$', '') AS period,
         strptime(after_ts, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AS after_ts,
         strptime(before_ts, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP AS before_ts
  FROM period_manifest
  UNION ALL
  SELECT 'history', 'latest', max(strptime(before_ts, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP), NULL
  FROM period_manifest WHERE manifest = 'history'
)"""

PARSE_PERIOD_MANIFEST_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

_IN_PERIOD = """(p.before_ts IS NOT NULL AND s.closed_at >= p.after_ts AND s.created_at <= p.before_ts)
                 OR (p.before_ts IS NULL AND s.closed_at >= p.after_ts)"""

CHANGESET_XML_TO_STORE_SQL = f"""WITH {_RAW}, {_PERIODS}
SELECT p.period, {", ".join("s." + c for c in _COLS.split(", "))}, s.tags
FROM typed s JOIN periods p ON p.manifest = 'history' AND ({_IN_PERIOD})
WHERE NOT s.quarantined AND s.closed_at IS NOT NULL AND s.num_changes > 0"""

CHANGESET_XML_FLAT_SQL = f"""WITH {_RAW}
SELECT {_COLS}, coalesce(tags['created_by'], '') AS created_by, coalesce(tags['imagery_used'], '') AS imagery_used,
       coalesce(tags['host'], '') AS host, coalesce(tags['hashtags'], '') AS hashtags
FROM typed WHERE NOT quarantined"""

REFRESH_TAIL_PERIOD_SQL = f"""WITH {_RAW}, {_PERIODS}
SELECT {_COLS}, tags FROM typed
WHERE NOT quarantined AND closed_at IS NOT NULL AND num_changes > 0
  AND closed_at >= (SELECT after_ts FROM periods WHERE period = 'latest')"""

_NUM_BAD = " OR ".join(
    [f"({a}_t IS NOT NULL AND NOT coalesce(regexp_full_match({a}_t, '\\s*[+-]?[0-9]+\\s*'), false))" for a in ("uid", "num_changes")]
    + [f"({b}_t IS NOT NULL AND NOT coalesce(regexp_full_match({b}_t, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'), false))"
       for b in ("min_lat", "min_lon", "max_lat", "max_lon")]
)

CHANGESET_FEED_VALIDATION_SQL = f"""WITH {_RAW},
probs AS (
  SELECT seq, pos, id_t AS id_text, [
    CASE WHEN id_t IS NULL OR NOT regexp_full_match(id_t, '\\s*[+-]?[0-9]+\\s*') THEN 'bad_id' END,
    CASE WHEN (created_at_t IS NOT NULL AND NOT {_TS_OK.format(x='created_at_t')})
           OR (closed_at_t IS NOT NULL AND NOT {_TS_OK.format(x='closed_at_t')}) THEN 'bad_timestamp' END,
    CASE WHEN {_NUM_BAD} THEN 'bad_number' END,
    CASE WHEN closed_at_t IS NULL THEN 'open' END,
    CASE WHEN TRY_CAST(trim(num_changes_t) AS BIGINT) = 0 THEN 'empty' END,
    CASE WHEN len(keys) <> len(list_distinct(keys)) THEN 'duplicate_tag' END] AS ps
  FROM typed)
SELECT seq, pos, id_text, problem FROM (SELECT seq, pos, id_text, unnest(ps) AS problem FROM probs) WHERE problem IS NOT NULL"""

UPSERT_CHANGESETS_SQL = f"""WITH {_RAW},
batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
                         FROM typed WHERE NOT quarantined) WHERE rn = 1)
SELECT {_COLS}, tags FROM (SELECT id, timezone('UTC', created_at) AS created_at, timezone('UTC', closed_at) AS closed_at,
                                  uid, "user", num_changes, min_lat, min_lon, max_lat, max_lon, tags FROM changesets)
WHERE id NOT IN (SELECT id FROM batch)
UNION ALL SELECT {_COLS}, tags FROM batch"""

_DISTINCT_STORE = """
dstore AS (
  SELECT DISTINCT id, timezone('UTC', created_at) AS created_at, timezone('UTC', closed_at) AS closed_at, uid, "user",
         num_changes, min_lat, min_lon, max_lat, max_lon, tags
  FROM changesets
)"""

CHANGESETS_IN_WINDOW_SQL = f"""WITH {_DISTINCT_STORE}
SELECT id, created_at, closed_at, uid, num_changes FROM dstore
WHERE closed_at IS NOT NULL AND num_changes > 0
  AND closed_at >= TIMESTAMP '2020-03-01 00:00:00' AND created_at <= TIMESTAMP '2020-04-01 00:00:00'"""

BUILD_SAMPLE_WINDOWS_SQL = f"""WITH {_DISTINCT_STORE}, {_PERIODS}
SELECT p.period AS "window", s.* FROM dstore s JOIN periods p
  ON p.manifest = 'sample' AND s.closed_at >= p.after_ts AND s.created_at <= p.before_ts
WHERE s.closed_at IS NOT NULL AND s.num_changes > 0"""

REPARTITION_STORE_SQL = f"""WITH {_DISTINCT_STORE}, {_PERIODS}
SELECT p.period, s.id, s.created_at, s.closed_at, s.uid, s.num_changes FROM dstore s JOIN periods p
  ON p.manifest = 'history' AND ({_IN_PERIOD})
WHERE s.closed_at IS NOT NULL AND s.num_changes > 0"""

CHANGESETS_TO_XML_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT id, timezone('UTC', created_at) AS created_at, timezone('UTC', closed_at) AS closed_at, uid, "user",
         num_changes, min_lat, min_lon, max_lat, max_lon, tags
  FROM changesets WHERE ends_with(filename, 'cs_latest.parquet'))
WHERE closed_at IS NOT NULL AND num_changes > 0"""

_LATEST_FEED = f"""
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
                 FROM typed WHERE NOT quarantined) WHERE rn = 1
)"""

STREAM_CHANGESET_UPSERT_SQL = f"WITH {_RAW}, {_LATEST_FEED} SELECT {_COLS}, tags, seq AS last_seq FROM latest"


def _stream_monthly_sql() -> str:
    from cartolog.plans.reference_sql import _editor_case, _lower

    return f"""WITH {_RAW}, {_LATEST_FEED}
SELECT date_trunc('month', closed_at) AS cs_month, {_editor_case(_lower("tags['created_by']"))} AS created_by,
       count(*) AS cs_count
FROM latest WHERE closed_at IS NOT NULL GROUP BY ALL"""


STREAM_MONTHLY_EDITOR_COUNTS_SQL = _stream_monthly_sql()

STREAM_LATE_CHANGESETS_SQL = f"""WITH {_RAW},
t AS (SELECT seq, pos, id, closed_at,
             epoch(TIMESTAMP '2026-09-01 00:00:00' + (seq - 7200000) * INTERVAL 1 MINUTE) - epoch(closed_at) AS lag
      FROM typed WHERE NOT quarantined AND closed_at IS NOT NULL)
SELECT seq, pos, id, closed_at, floor(lag / 60)::BIGINT AS delay_minutes FROM t WHERE lag > 3600"""

STREAM_NEW_CONTRIBUTORS_SQL = f"""WITH {_RAW}
SELECT uid, min(seq) AS first_seq, arg_min(pos, (seq, pos)) AS first_pos, arg_min(id, (seq, pos)) AS first_id,
       uid IN (SELECT uid FROM changesets) AS in_store
FROM typed WHERE NOT quarantined AND uid > 0 GROUP BY uid"""

STREAM_DEDUP_ELEMENTS_SQL = f"""WITH {_RAW}
SELECT min(seq) AS seq, arg_min(pos, (seq, pos)) AS pos, arg_min(id_t, (seq, pos)) AS id_text, count(*) AS copies
FROM typed GROUP BY element"""

QUARANTINED_FEED_ELEMENTS_SQL = f"WITH {_RAW} SELECT seq, pos, element FROM typed WHERE quarantined"

# Both reports in full, over the store and over the merged store; what differs is listed.
REPORT_CHANGES_AFTER_REFRESH_SQL = f"""
WITH merged AS (SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', closed_at) AS closed_at), '' AS filename FROM ({UPSERT_CHANGESETS_SQL})),
old AS (SELECT 'monthly_editors' AS report, * FROM ({ref.MONTHLY_EDITORS_SQL}) UNION ALL SELECT 'monthly_hosts', *, NULL FROM ({ref.MONTHLY_HOSTS_SQL})),
new AS (SELECT 'monthly_editors' AS report, * FROM ({ref.MONTHLY_EDITORS_SQL.replace("FROM changesets", "FROM merged")})
        UNION ALL SELECT 'monthly_hosts', *, NULL FROM ({ref.MONTHLY_HOSTS_SQL.replace("FROM changesets", "FROM merged")})),
every AS (SELECT report, cs_month, created_by AS label FROM old UNION SELECT report, cs_month, created_by FROM new)
SELECT e.report, e.cs_month, e.label, coalesce(o.cs_count, 0) AS old_count, coalesce(n.cs_count, 0) AS new_count,
  CASE WHEN e.report = 'monthly_editors' THEN coalesce(o.cs_count_first_cs, 0) END AS old_first,
  CASE WHEN e.report = 'monthly_editors' THEN coalesce(n.cs_count_first_cs, 0) END AS new_first
FROM every e
LEFT JOIN old o ON o.report = e.report AND o.cs_month IS NOT DISTINCT FROM e.cs_month AND o.created_by = e.label
LEFT JOIN new n ON n.report = e.report AND n.cs_month IS NOT DISTINCT FROM e.cs_month AND n.created_by = e.label
WHERE coalesce(o.cs_count, 0) <> coalesce(n.cs_count, 0) OR coalesce(o.cs_count_first_cs, 0) <> coalesce(n.cs_count_first_cs, 0)"""

WRITE_TRIAL_DUMP_SQL = f"SELECT * EXCLUDE (\"window\") FROM ({BUILD_SAMPLE_WINDOWS_SQL})"
