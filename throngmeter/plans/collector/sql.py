"""DuckDB reference queries over the input tables. Tests compare the collector jobs against their results."""


def _strict_json(expr: str) -> str:
    """Build SQL returning ``expr`` if it is strict JSON, else null. DuckDB alone also accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_lenient_syntax = rf"regexp_matches({without_strings}, '(?i),\s*[}}\]]|nan|inf')"
    return f"CASE WHEN json_valid({expr}) AND NOT {has_lenient_syntax} THEN {expr} END"


def _count(field: str) -> str:
    json_type = f"json_type(doc, '$.data.{field}')"
    raw_value = f"json_extract_string(doc, '$.data.{field}')"
    return f"""CASE WHEN {json_type} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({raw_value} AS DOUBLE)) AS BIGINT)
        WHEN regexp_full_match({raw_value}, '-?[0-9]+') THEN TRY_CAST({raw_value} AS BIGINT) END AS {field}"""


def _flag(field: str) -> str:
    raw_value = f"json_extract(doc, '$.data.{field}')::VARCHAR"
    return f"""CASE WHEN {raw_value} IN ('true', '1', '1.0') THEN true
        WHEN {raw_value} IN ('false', '0', '0.0') THEN false END AS {field}"""


STRICT_SAVED_FILE = _strict_json("file_text")

# Deduplicated responses with their outcome and the parsed body as `doc`.
OUTCOMES = f"""
SELECT *, CASE
    WHEN status >= 500 OR content_type = 'text/html' THEN 'server_error'
    WHEN doc IS NULL THEN 'parse_error'
    WHEN TRY_CAST(json_extract_string(doc, '$.error') AS DOUBLE) = 404 THEN 'not_found'
    WHEN coalesce(json_type(doc, '$.data'), 'NULL') = 'NULL' THEN 'missing_data'
    ELSE 'ok' END AS outcome
FROM (SELECT DISTINCT *, {_strict_json("body")} AS doc FROM responses)
"""

# Select list that builds a sample from an OUTCOMES row with a community_id.
SAMPLE_COLUMNS = f"""
response_id AS sample_id, community_id, received_ms AS ts_ms, {_count("subscribers")}, {_count("accounts_active")},
{_flag("public_traffic")}, {_count("created_utc")}, {_flag("quarantine")}, {_flag("accounts_active_is_fuzzed")}
"""


def routed_responses(registry: str = "communities") -> str:
    """Build a query that joins OUTCOMES to ``registry`` to add the community_id and disposition."""
    return f"""
SELECT o.*, c.community_id, CASE
    WHEN c.name IS NULL THEN 'unregistered'
    WHEN NOT c.is_active THEN 'inactive'
    WHEN response_id > min(response_id) FILTER (outcome = 'not_found') OVER (PARTITION BY o.name) THEN 'skipped'
    WHEN outcome = 'ok' THEN 'stored'
    ELSE outcome END AS disposition
FROM ({OUTCOMES}) o LEFT JOIN {registry} c ON c.name = o.name
"""


CLEAN_WATCHLIST = r"""
SELECT line_no, regexp_replace(line, '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g') AS name
FROM watchlist WHERE name <> '' AND NOT starts_with(name, '#')
"""

REGISTER_COMMUNITIES = f"""
SELECT community_id, name, is_active, false AS is_new FROM communities
UNION ALL
SELECT (SELECT coalesce(max(community_id), 0) FROM communities) + row_number() OVER (ORDER BY min(line_no)),
    name, true, true
FROM ({CLEAN_WATCHLIST}) ANTI JOIN communities USING (name) GROUP BY name
"""

CLASSIFY_RESPONSES = f"SELECT response_id, name, outcome FROM ({OUTCOMES})"

EXTRACT_SAMPLES = f"SELECT {SAMPLE_COLUMNS} FROM ({OUTCOMES}) JOIN communities USING (name) WHERE outcome = 'ok'"

DROP_DEACTIVATED = f"""
SELECT response_id, community_id, name, outcome FROM ({routed_responses()})
WHERE disposition NOT IN ('unregistered', 'inactive', 'skipped')
"""

DEAD_LETTERS = f"""
SELECT response_id, name, received_ms, status, content_type, body, outcome FROM ({routed_responses()})
WHERE disposition IN ('parse_error', 'missing_data')
"""

DEACTIVATE_MISSING = f"""
WITH routed AS ({routed_responses()})
SELECT c.community_id, c.name, c.is_active AND f.response_id IS NULL AS is_active,
    f.response_id, f.received_ms AS deactivated_ms,
    CASE WHEN f.response_id IS NOT NULL THEN
        (SELECT count(*) FROM routed r WHERE r.name = c.name AND r.response_id > f.response_id) END AS dropped_after
FROM communities c LEFT JOIN routed f ON f.name = c.name AND f.disposition = 'not_found'
"""
