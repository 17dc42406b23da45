"""DuckDB reference queries over the input tables, used by the tests to verify the maintenance jobs."""

from throngmeter.plans.collector.sql import STRICT_SAVED_FILE
from throngmeter.plans.reports.sql import ACTIVE, DAY, HOUR, SAMPLES_WITH_NAMES
from throngmeter.schemas import BOOLEAN, METRICS

_FIELDS = ", ".join(METRICS.names)
_TYPED = {
    field.name: (
        f"CASE {field.name} WHEN '0' THEN false WHEN '1' THEN true END"
        if field.dataType == BOOLEAN
        else f"CASE WHEN regexp_full_match({field.name}, '-?[0-9]+') THEN TRY_CAST({field.name} AS BIGINT) END"
    )
    for field in METRICS
}
_TYPED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in _TYPED.items())
_INVALID = ", ".join(
    f"if({name} IS NOT NULL AND {expr} IS NULL, '{name}', NULL)"
    for name, expr in _TYPED.items()
)

IMPORT_PEER_STORE = f"""
SELECT row_id, name, ts_ms, {_TYPED_COLUMNS}, concat_ws(',', {_INVALID}) AS bad_fields
FROM peer_samples LEFT JOIN peer_communities USING (peer_id)
"""

MERGE_PEER_STORE = f"""
WITH registry AS (
    SELECT name, coalesce(
        community_id,
        (SELECT coalesce(max(community_id), 0) FROM (FROM communities UNION ALL BY NAME FROM samples))
            + row_number() OVER (PARTITION BY community_id ORDER BY peer_id)
    ) AS community_id, coalesce(c.is_active, true) AND coalesce(p.is_active <> 0, true) AS is_active
    FROM communities c FULL JOIN peer_communities p USING (name)
), own AS (
    SELECT name, ts_ms, subscribers, accounts_active, false AS added FROM {SAMPLES_WITH_NAMES}
), firsts AS (
    SELECT name, ts_ms, subscribers, accounts_active, true AS added FROM ({IMPORT_PEER_STORE})
    QUALIFY row_number() OVER (PARTITION BY name, ts_ms ORDER BY row_id) = 1
)
SELECT name, community_id, is_active, count(*) FILTER (NOT added) AS own_samples,
    count(*) FILTER (added) AS added_samples, {ACTIVE} AS active
FROM registry LEFT JOIN (FROM own UNION ALL FROM firsts ANTI JOIN own USING (name, ts_ms)) USING (name) GROUP BY 1, 2, 3
"""

RECONCILE_COLLECTORS = f"""
WITH readings AS (
    SELECT row_id, name, ts_ms, TRY_CAST(accounts_active AS BIGINT) AS accounts
    FROM peer_samples JOIN peer_communities USING (peer_id)
    WHERE regexp_full_match(accounts_active, '[0-9]+') AND accounts IS NOT NULL
), paired AS (
    SELECT r.name, r.row_id, abs(s.accounts_active - r.accounts) AS difference
    FROM readings r LEFT JOIN (FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0) s
        ON s.name = r.name AND s.ts_ms BETWEEN r.ts_ms - 550000 AND r.ts_ms + 550000
    QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY abs(s.ts_ms - r.ts_ms), s.ts_ms, s.sample_id) = 1
)
SELECT name, count(row_id) AS peer_readings, count(difference) AS matched,
    count(*) FILTER (difference = 0) AS agreeing, avg(difference) AS mean_abs_diff
FROM communities JOIN peer_communities USING (name) LEFT JOIN paired USING (name) GROUP BY name
"""


def _saved_string(path: str) -> str:
    return f"CASE WHEN json_type(answer, '{path}') = 'VARCHAR' THEN json_extract_string(answer, '{path}') END"


def _redact_token(text: str) -> str:
    return f"if(token <> '', replace({text}, token, '[redacted]'), {text})"


_POLL_NAME = f"regexp_extract_all({_saved_string('$.request.path')}, '(?s)^/r/(.*)/about$', 1)[1]"
_AUTHORIZATION = "[key FOR key IN json_keys(doc, '$.request.headers') IF lower(key) = 'authorization'][1]"
_TOKEN = f"regexp_replace(json_extract_string(doc, '$.request.headers.' || {_AUTHORIZATION}), '(?i)^bearer ', '')"
_CONTENT_TYPE = _saved_string('$.headers."content-type"')
IMPORT_SAVED_RESPONSES = rf"""
WITH kinds AS (
    SELECT file_name, doc, CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN NOT json_exists(doc, '$.request') THEN 'login_failure'
        WHEN json_exists(doc, '$.error') THEN 'parse_error' ELSE 'missing_data' END AS kind
    FROM (SELECT file_name, {STRICT_SAVED_FILE} AS doc FROM saved_responses)
)
SELECT file_name, TRY_CAST(regexp_extract(file_name, '^data/([0-9]+)\.txt$', 1) AS BIGINT) AS saved_ms, kind,
    {_redact_token(_POLL_NAME)} AS name,
    CASE WHEN json_type(answer, '$.status') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(answer, '$.status') AS INT) END AS status,
    {_redact_token(_CONTENT_TYPE)} AS content_type, {_redact_token(_saved_string("$.content"))} AS raw_body
FROM (SELECT *, CASE WHEN kind IN ('parse_error', 'missing_data') THEN doc END AS answer, {_TOKEN} AS token FROM kinds)
"""

HOURLY_TOTALS = f"""
SELECT community_id, {HOUR} AS hour, count(*) AS sample_count,
    count(accounts_active) AS accounts_count, TRY_CAST(sum(accounts_active) AS BIGINT) AS accounts_sum,
    min(accounts_active) AS accounts_min, max(accounts_active) AS accounts_max,
    count(subscribers) AS subscribers_count, TRY_CAST(sum(subscribers) AS BIGINT) AS subscribers_sum,
    min(subscribers) AS subscribers_min, max(subscribers) AS subscribers_max
FROM samples GROUP BY 1, 2
"""

_LATEST = ", ".join(
    f"last({name} ORDER BY ts_ms, sample_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in METRICS.names
)
LATEST_SNAPSHOT = f"""
SELECT community_id, name, is_active, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, {_LATEST}
FROM communities LEFT JOIN samples USING (community_id) GROUP BY 1, 2, 3
"""

RETENTION_REPORT = f"""
SELECT community_id, count(*) FILTER (kept) AS raw_kept, count(*) FILTER (NOT kept) AS raw_replaced,
    count(DISTINCT {DAY}) FILTER (NOT kept) AS summary_rows,
    min(subscribers) AS subscribers_min, max(subscribers) AS subscribers_max, {ACTIVE} AS active
FROM (SELECT *, max({DAY}) OVER () - {DAY} < 7 AS kept FROM samples) GROUP BY 1
"""

COMPACT_REPEATED_READINGS = f"""
SELECT samples.*, copies, conflicting FROM samples JOIN (
    SELECT min(sample_id) AS sample_id, count(*) AS copies, count(DISTINCT row({_FIELDS})) > 1 AS conflicting
    FROM samples GROUP BY community_id, ts_ms
) USING (sample_id)
"""

FLAG_HISTORY = """
WITH flags AS (
    SELECT community_id, ts_ms, sample_id, unnest(['quarantine', 'public_traffic']) AS flag,
        unnest([quarantine, public_traffic]) AS flag_value
    FROM samples
), marked AS (
    SELECT *, flag_value IS DISTINCT FROM lag(flag_value) OVER (
        PARTITION BY community_id, flag ORDER BY ts_ms, sample_id
    ) AS changed
    FROM flags WHERE flag_value IS NOT NULL
), numbered AS (
    SELECT *,
        (count(*) FILTER (changed) OVER (PARTITION BY community_id, flag ORDER BY ts_ms, sample_id))::INT AS version
    FROM marked
)
SELECT community_id, flag, version, flag_value, min(ts_ms) AS valid_from_ms,
    lead(min(ts_ms)) OVER (PARTITION BY community_id, flag ORDER BY version) AS valid_to_ms, count(*) AS sample_count
FROM numbered GROUP BY 1, 2, 3, 4
"""

MERGE_CASE_TWINS = f"""
WITH kept AS (
    SELECT *, first(community_id) OVER (
        PARTITION BY translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY is_active DESC, community_id
    ) AS keeper_id
    FROM communities
)
SELECT community_id, name, keeper_id, is_active AND community_id = keeper_id AS is_active,
    coalesce(had, 0) AS samples_before, coalesce(has, 0) AS samples_after, active
FROM kept
LEFT JOIN (SELECT community_id, count(*) AS had FROM samples GROUP BY 1) USING (community_id)
LEFT JOIN (
    SELECT keeper_id AS community_id, count(*) AS has, {ACTIVE} AS active
    FROM samples JOIN kept USING (community_id) GROUP BY keeper_id
) USING (community_id)
"""
