"""Reference SQL for the changeset jobs, in DuckDB's dialect.

Each constant states, as plain SQL over the input tables (``changesets``
registered as a view), what the job of the same name returns.  The test
suite runs both and compares the results; the SQL is a specification, not
an execution path.  Times are turned into UTC wall-clock values.
"""

from __future__ import annotations

from cartolog.functions.labels import EDITOR_RULES, HOST_FAMILY_PREFIXES


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _editor_case(col: str) -> str:
    arms = []
    for patterns, label in EDITOR_RULES:
        cond = " OR ".join(f"{col} LIKE {_quote(p)}" for p in patterns)
        arms.append(f"WHEN {cond} THEN {_quote(label)}")
    return "CASE " + " ".join(arms) + " ELSE 'others' END"


def _host_label(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'no_data' WHEN {col} = 'http_host' THEN 'http_host' "
        f"ELSE split_part({col}, '/', 1) END"
    )


def _host_family(col: str) -> str:
    arms = " ".join(f"WHEN starts_with({col}, {_quote(p)}) THEN {_quote(l)}" for p, l in HOST_FAMILY_PREFIXES)
    return f"CASE {arms} ELSE {_host_label(col)} END"


def _lower(col: str) -> str:
    # Full Unicode lower-casing maps the dotted capital I (U+0130) to 'i' plus
    # a combining dot (U+0307); DuckDB's lower() drops the dot.
    return f"lower(replace({col}, 'İ', 'i̇'))"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _month(col: str) -> str:
    return f"date_trunc('month', {_utc(col)})"


_NORMALIZED = f"""
normalized AS (
  SELECT id, {_utc('created_at')} AS created_at, {_utc('closed_at')} AS closed_at, uid, "user", num_changes,
         min_lat, min_lon, max_lat, max_lon,
         {_lower("tags['created_by']")} AS created_by,
         {_lower("tags['imagery_used']")} AS imagery_used,
         CASE WHEN tags['host'] LIKE 'http:%' THEN 'http_host'
              ELSE replace(replace(lower(tags['host']), 'https://', ''), 'www.', '') END AS host,
         {_lower("tags['hashtags']")} AS hashtags,
         regexp_replace(filename, '^.*/', '') AS filename
  FROM changesets
)"""

_CLEAN = """
clean AS (
  SELECT id, closed_at, created_by, uid, host FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY closed_at DESC NULLS LAST,
           created_by ASC NULLS LAST, uid ASC NULLS LAST, host ASC NULLS LAST) AS rn
    FROM normalized) WHERE rn = 1
)"""

_FACTS = """
facts AS (
  SELECT id, created_at, closed_at, uid, "user", num_changes, min_lat, min_lon, max_lat, max_lon,
         created_by, imagery_used, host, hashtags FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY closed_at DESC NULLS LAST,
           created_by ASC NULLS LAST, uid ASC NULLS LAST, host ASC NULLS LAST,
           created_at ASC NULLS LAST, "user" ASC NULLS LAST, num_changes ASC NULLS LAST,
           min_lat ASC NULLS LAST, min_lon ASC NULLS LAST, max_lat ASC NULLS LAST, max_lon ASC NULLS LAST,
           imagery_used ASC NULLS LAST, hashtags ASC NULLS LAST) AS rn
    FROM normalized) WHERE rn = 1
)"""

_FIRSTS = """
firsts AS (
  SELECT uid, arg_min(id, (closed_at, id)) FILTER (WHERE closed_at IS NOT NULL) AS first_cs_id
  FROM clean WHERE uid > 0 GROUP BY uid
)"""

_MONTHLY_EDITORS = f"""
monthly AS (
  SELECT date_trunc('month', closed_at) AS cs_month, {_editor_case('created_by')} AS created_by,
         count(*) AS cs_count, count(f.first_cs_id) AS cs_count_first_cs
  FROM clean c LEFT JOIN firsts f ON c.id = f.first_cs_id
  GROUP BY ALL
)"""

_BASE = f"WITH {_NORMALIZED}, {_CLEAN}, {_FACTS}, {_FIRSTS}, {_MONTHLY_EDITORS}"

NORMALIZE_CHANGESETS_SQL = f"WITH {_NORMALIZED} SELECT * FROM normalized"
CLEAN_CHANGESETS_SQL = f"WITH {_NORMALIZED}, {_CLEAN} SELECT * FROM clean"
CHANGESET_FACTS_SQL = f"WITH {_NORMALIZED}, {_FACTS} SELECT * FROM facts"
USER_FIRST_CHANGESET_SQL = f"WITH {_NORMALIZED}, {_CLEAN}, {_FIRSTS} SELECT * FROM firsts"

USER_SEQUENCE_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT id, uid, row_number() OVER (PARTITION BY uid ORDER BY closed_at ASC NULLS LAST, id) AS cs_number_per_user
FROM clean WHERE uid > 0"""

MONTHLY_EDITORS_SQL = f"{_BASE} SELECT * FROM monthly"

MONTHLY_HOSTS_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT date_trunc('month', closed_at) AS cs_month, {_host_label('host')} AS host, count(*) AS cs_count
FROM clean GROUP BY ALL"""

MONTHLY_HOST_FAMILIES_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT date_trunc('month', closed_at) AS cs_month, {_host_family('host')} AS host, count(*) AS cs_count
FROM clean GROUP BY ALL"""

EDITOR_LABEL_LOOKUP_SQL = f"""
SELECT v AS created_by, {_editor_case('v')} AS label, count(*) AS rows
FROM (SELECT {_lower("tags['created_by']")} AS v FROM changesets) GROUP BY v"""

HOST_LABEL_LOOKUP_SQL = f"""
SELECT host, normalized, {_host_label('normalized')} AS label, rows FROM (
  SELECT h AS host,
         CASE WHEN h LIKE 'http:%' THEN 'http_host'
              ELSE replace(replace(lower(h), 'https://', ''), 'www.', '') END AS normalized,
         count(*) AS rows
  FROM (SELECT tags['host'] AS h FROM changesets) GROUP BY h)"""

EDITOR_SHARE_BY_MONTH_SQL = f"""{_BASE}
SELECT cs_month, created_by, cs_count, sum(cs_count) OVER (PARTITION BY cs_month)::BIGINT AS month_total,
       cs_count / sum(cs_count) OVER (PARTITION BY cs_month) AS share
FROM monthly WHERE cs_month IS NOT NULL"""

EDITOR_RANK_BY_YEAR_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
per AS (SELECT year(closed_at)::INT AS year, {_editor_case('created_by')} AS created_by, count(*) AS changesets
        FROM clean WHERE closed_at IS NOT NULL GROUP BY ALL)
SELECT year, created_by, changesets, (rank() OVER (PARTITION BY year ORDER BY changesets DESC))::INT AS rank FROM per"""

EDITOR_MONTH_OVER_MONTH_SQL = f"""{_BASE}
SELECT m.cs_month, m.created_by, m.cs_count, coalesce(p.cs_count, 0)::BIGINT AS prev_count,
       (m.cs_count - coalesce(p.cs_count, 0))::BIGINT AS change
FROM monthly m LEFT JOIN monthly p
  ON p.created_by = m.created_by AND p.cs_month = m.cs_month - INTERVAL 1 MONTH
WHERE m.cs_month IS NOT NULL"""

HOST_EDITOR_MATRIX_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT {_host_label('host')} AS host, {_editor_case('created_by')} AS created_by, count(*) AS changesets
FROM clean GROUP BY ALL"""

_PIECES = "list_distinct(list_filter(list_transform(string_split({c}, ';'), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> ''))"

HASHTAG_COUNTS_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT cs_month, hashtag, count(DISTINCT id) AS changesets FROM (
  SELECT id, date_trunc('month', closed_at) AS cs_month, unnest({_PIECES.format(c='hashtags')}) AS hashtag
  FROM facts WHERE closed_at IS NOT NULL AND hashtags IS NOT NULL)
GROUP BY ALL"""

IMAGERY_USAGE_BY_YEAR_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT year, imagery, count(DISTINCT id) AS changesets FROM (
  SELECT id, year(closed_at)::INT AS year, unnest({_PIECES.format(c='imagery_used')}) AS imagery
  FROM facts WHERE closed_at IS NOT NULL AND imagery_used IS NOT NULL)
GROUP BY ALL"""

CHANGESET_DURATION_BY_EDITOR_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT created_by, count(*) AS changesets, avg(d) AS avg_duration_s, median(d)::DOUBLE AS median_duration_s,
       max(d)::BIGINT AS max_duration_s FROM (
  SELECT {_editor_case('created_by')} AS created_by, epoch(closed_at) - epoch(created_at) AS d
  FROM facts WHERE created_at IS NOT NULL AND closed_at IS NOT NULL)
GROUP BY ALL"""

EDITS_PERCENTILES_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT date_trunc('month', closed_at) AS cs_month, count(*) AS changesets, sum(num_changes)::BIGINT AS total_changes,
       quantile_cont(num_changes, 0.5) AS p50, quantile_cont(num_changes, 0.9) AS p90,
       quantile_cont(num_changes, 0.99) AS p99
FROM facts WHERE closed_at IS NOT NULL AND num_changes > 0 GROUP BY ALL"""

BBOX_GRID_ACTIVITY_BY_YEAR_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT year(closed_at)::INT AS year, floor((min_lat + max_lat) / 2)::INT AS cell_lat,
       floor((min_lon + max_lon) / 2)::INT AS cell_lon, count(*) AS changesets, sum(num_changes)::BIGINT AS changes
FROM facts
WHERE closed_at IS NOT NULL AND NOT (min_lat = 0 AND min_lon = 0 AND max_lat = 0 AND max_lon = 0)
GROUP BY ALL"""

OVERSIZED_BBOX_CHANGESETS_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT id, uid, {_editor_case('created_by')} AS created_by, num_changes,
       max_lat - min_lat AS height_deg, max_lon - min_lon AS width_deg
FROM facts WHERE max_lat - min_lat > 1.0 OR max_lon - min_lon > 1.0"""

ANONYMOUS_SHARE_BY_YEAR_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT year(closed_at)::INT AS year, count(*) AS changesets, count(*) FILTER (WHERE uid <= 0) AS anonymous,
       (count(*) FILTER (WHERE uid <= 0)) / count(*) AS share
FROM clean WHERE closed_at IS NOT NULL GROUP BY ALL"""

_FLAG = "lower(regexp_replace(tags['{k}'], '^\\s+|\\s+$', '', 'g')) = 'yes'"

BOT_ACTIVITY_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_FACTS},
bots AS (SELECT DISTINCT id FROM changesets WHERE {_FLAG.format(k='bot')})
SELECT date_trunc('month', f.closed_at) AS cs_month, count(*) AS changesets,
       count(b.id) AS bot_changesets, coalesce(sum(f.num_changes) FILTER (WHERE b.id IS NOT NULL), 0)::BIGINT AS bot_edits
FROM facts f LEFT JOIN bots b ON f.id = b.id WHERE f.closed_at IS NOT NULL GROUP BY ALL"""

REVIEW_REQUESTS_BY_EDITOR_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
rq AS (SELECT DISTINCT id FROM changesets WHERE {_FLAG.format(k='review_requested')})
SELECT {_editor_case('c.created_by')} AS created_by, count(*) AS changesets, count(rq.id) AS review_requested,
       count(rq.id) / count(*) AS share
FROM clean c LEFT JOIN rq ON c.id = rq.id GROUP BY ALL"""

USER_ACTIVITY_SUMMARY_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
r AS (SELECT uid, closed_at, {_editor_case('created_by')} AS label FROM clean WHERE uid > 0),
main AS (SELECT uid, arg_min(label, (-n, label)) AS main_editor FROM (
           SELECT uid, label, count(*) AS n FROM r GROUP BY ALL) GROUP BY uid)
SELECT r.uid, count(*) AS changesets, min(closed_at) AS first_closed, max(closed_at) AS last_closed,
       count(DISTINCT date_trunc('month', closed_at)) AS active_months, count(DISTINCT label) AS editors,
       any_value(main.main_editor) AS main_editor
FROM r JOIN main USING (uid) GROUP BY r.uid"""

USER_NAME_HISTORY_SQL = f"""WITH {_NORMALIZED}
SELECT uid, "user", min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT id) AS changesets,
       count(*) OVER (PARTITION BY uid) AS names_for_uid
FROM normalized WHERE uid > 0 AND "user" IS NOT NULL GROUP BY uid, "user" """

ACTIVE_USERS_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}
SELECT date_trunc('month', closed_at) AS cs_month, count(DISTINCT uid) FILTER (WHERE uid > 0) AS active_users,
       count(*) AS changesets, count(*) FILTER (WHERE uid <= 0) AS anonymous_changesets
FROM clean WHERE closed_at IS NOT NULL GROUP BY ALL"""

_USER_MONTHS = """
um AS (SELECT DISTINCT uid, date_trunc('month', closed_at) AS cs_month FROM clean WHERE uid > 0 AND closed_at IS NOT NULL),
fm AS (SELECT f.uid, date_trunc('month', c.closed_at) AS first_month
       FROM firsts f JOIN clean c ON c.id = f.first_cs_id WHERE f.first_cs_id IS NOT NULL)"""

NEW_VS_RETURNING_USERS_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}, {_FIRSTS}, {_USER_MONTHS}
SELECT cs_month, count(*) AS active_users, count(*) FILTER (WHERE cs_month = first_month) AS new_users,
       count(*) - count(*) FILTER (WHERE cs_month = first_month) AS returning_users
FROM um LEFT JOIN fm USING (uid) GROUP BY cs_month"""

CUMULATIVE_CONTRIBUTORS_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}, {_FIRSTS}, {_USER_MONTHS},
n AS (SELECT first_month AS cs_month, count(*) AS new_users FROM fm GROUP BY 1),
months AS (SELECT unnest(generate_series(min(cs_month), max(cs_month), INTERVAL 1 MONTH)) AS cs_month FROM n)
SELECT m.cs_month, coalesce(n.new_users, 0)::BIGINT AS new_users,
       (sum(coalesce(n.new_users, 0)) OVER (ORDER BY m.cs_month))::BIGINT AS cumulative_users
FROM months m LEFT JOIN n USING (cs_month)"""

COHORT_RETENTION_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}, {_FIRSTS}, {_USER_MONTHS},
a AS (SELECT fm.first_month AS cohort_month, um.uid,
             ((year(um.cs_month) - year(fm.first_month)) * 12 + month(um.cs_month) - month(fm.first_month))::INT AS months_since
      FROM um JOIN fm USING (uid)),
sizes AS (SELECT first_month AS cohort_month, count(*) AS cohort_users FROM fm GROUP BY 1)
SELECT cohort_month, months_since, count(DISTINCT uid) AS users, any_value(cohort_users) AS cohort_users
FROM a JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since"""

USER_LONGEST_STREAK_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
um AS (SELECT DISTINCT uid, date_trunc('month', closed_at) AS m FROM clean WHERE uid > 0 AND closed_at IS NOT NULL),
g AS (SELECT uid, m, (year(m) * 12 + month(m)) - row_number() OVER (PARTITION BY uid ORDER BY m) AS grp FROM um),
runs AS (SELECT uid, grp, count(*) AS len, min(m) AS start FROM g GROUP BY ALL)
SELECT uid, max(len)::INT AS longest_streak, arg_min(start, (-len, start)) AS streak_start, sum(len)::BIGINT AS active_months
FROM runs GROUP BY uid"""

USER_SESSIONS_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
r AS (SELECT uid, id, closed_at,
             lag(closed_at) OVER (PARTITION BY uid ORDER BY closed_at, id) AS prev
      FROM clean WHERE uid > 0 AND closed_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(closed_at) - epoch(prev) > 3600 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY uid ORDER BY closed_at, id ROWS UNBOUNDED PRECEDING) AS session_no FROM r)
SELECT uid, session_no::BIGINT AS session_no, min(closed_at) AS session_start, max(closed_at) AS session_end,
       count(*) AS changesets FROM s GROUP BY ALL"""

TOP_USERS_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
c AS (SELECT date_trunc('month', closed_at) AS cs_month, uid, count(*) AS changesets
      FROM clean WHERE uid > 0 AND closed_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cs_month ORDER BY changesets DESC, uid) AS rank FROM c)
SELECT cs_month, rank::INT AS rank, uid, changesets FROM r WHERE rank <= 10"""

EDITOR_SWITCHERS_SQL = f"""WITH {_NORMALIZED}, {_CLEAN}, {_FIRSTS},
r AS (SELECT id, uid, closed_at, {_editor_case('created_by')} AS label FROM clean WHERE uid > 0),
l AS (SELECT uid, arg_max(label, (closed_at, id)) FILTER (WHERE closed_at IS NOT NULL) AS last_editor,
             count(DISTINCT label) AS editors FROM r GROUP BY uid)
SELECT f.uid, fr.label AS first_editor, l.last_editor, l.editors, fr.label <> l.last_editor AS switched
FROM firsts f JOIN r fr ON fr.id = f.first_cs_id JOIN l ON l.uid = f.uid"""


HOST_SHARE_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
m AS (SELECT date_trunc('month', closed_at) AS cs_month, {_host_label('host')} AS host, count(*) AS cs_count
      FROM clean GROUP BY ALL)
SELECT cs_month, host, cs_count, sum(cs_count) OVER (PARTITION BY cs_month)::BIGINT AS month_total,
       cs_count / sum(cs_count) OVER (PARTITION BY cs_month) AS share
FROM m WHERE cs_month IS NOT NULL"""

EDITOR_VERSIONS_BY_MONTH_SQL = f"""WITH {_NORMALIZED}, {_CLEAN},
v AS (SELECT date_trunc('month', closed_at) AS cs_month, {_editor_case('created_by')} AS created_by,
             created_by AS version, count(*) AS changesets
      FROM clean WHERE closed_at IS NOT NULL GROUP BY ALL)
SELECT cs_month, created_by, version, changesets,
       changesets / sum(changesets) OVER (PARTITION BY cs_month, created_by) AS share_of_label
FROM v"""

LOCALE_SHARE_BY_YEAR_SQL = f"""WITH {_NORMALIZED.replace("FROM changesets", "FROM (SELECT *, tags['locale'] AS _tag FROM changesets)").replace("AS filename", "AS filename, _tag")},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY closed_at DESC NULLS LAST,
           created_by ASC NULLS LAST, uid ASC NULLS LAST, host ASC NULLS LAST, _tag ASC NULLS LAST) AS rn
    FROM normalized) WHERE rn = 1 AND closed_at IS NOT NULL
),
per AS (SELECT year(closed_at)::INT AS year, _tag AS locale, count(*) AS changesets FROM latest GROUP BY ALL)
SELECT year, locale, changesets, changesets / sum(changesets) OVER (PARTITION BY year) AS share FROM per"""

CHANGESET_AREA_BY_EDITOR_SQL = f"""WITH {_NORMALIZED}, {_FACTS}
SELECT year(closed_at)::INT AS year, {_editor_case('created_by')} AS created_by, count(*) AS changesets,
       sum((max_lat - min_lat) * (max_lon - min_lon)) AS total_area_deg2,
       quantile_cont((max_lat - min_lat) * (max_lon - min_lon), 0.5) AS median_area_deg2
FROM facts
WHERE closed_at IS NOT NULL AND NOT (min_lat = 0 AND min_lon = 0 AND max_lat = 0 AND max_lon = 0)
GROUP BY ALL"""

EDITOR_RETENTION_BY_LABEL_SQL = f"""{_BASE},
newcomers AS (
  SELECT f.uid, {_editor_case('c.created_by')} AS created_by, date_trunc('month', c.closed_at) AS began
  FROM firsts f JOIN clean c ON c.id = f.first_cs_id),
judged AS (
  SELECT created_by, began + INTERVAL 6 MONTH <= (SELECT date_trunc('month', max(closed_at)) FROM clean) AS observed,
    EXISTS (SELECT 1 FROM clean c WHERE c.uid = n.uid AND date_trunc('month', c.closed_at) = n.began + INTERVAL 6 MONTH) AS active
  FROM newcomers n)
SELECT created_by, count(*) AS newcomers, count(*) FILTER (WHERE observed) AS observed,
  count(*) FILTER (WHERE observed AND active) AS retained,
  count(*) FILTER (WHERE observed AND active) / nullif(count(*) FILTER (WHERE observed), 0) AS share
FROM judged GROUP BY created_by"""

CAMPAIGN_OUTCOMES_SQL = f"""{_BASE},
closed AS (SELECT id, uid, closed_at, num_changes, coalesce({_PIECES.format(c='hashtags')}, []) AS tags FROM facts WHERE closed_at IS NOT NULL),
carried AS (SELECT *, unnest(tags) AS hashtag FROM closed),
newcomers AS (SELECT c.hashtag, c.uid, c.closed_at FROM carried c JOIN firsts f ON f.uid = c.uid AND f.first_cs_id = c.id),
lasting AS (
  SELECT n.hashtag, count(*) AS newcomers, count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM closed o WHERE o.uid = n.uid AND o.closed_at > n.closed_at AND NOT list_contains(o.tags, n.hashtag))) AS continued
  FROM newcomers n GROUP BY n.hashtag)
SELECT c.hashtag, count(*) AS changesets, sum(c.num_changes)::BIGINT AS edits, min(c.closed_at) AS first_closed, max(c.closed_at) AS last_closed,
  count(DISTINCT c.uid) FILTER (WHERE c.uid > 0) AS contributors, coalesce(any_value(l.newcomers), 0) AS newcomers, coalesce(any_value(l.continued), 0) AS continued
FROM carried c LEFT JOIN lasting l ON l.hashtag = c.hashtag GROUP BY c.hashtag"""
