"""DuckDB reference queries over the input tables, used by the tests to verify the monitoring jobs."""

from throngmeter.plans.collector.sql import CLEAN_WATCHLIST, OUTCOMES
from throngmeter.plans.reports.sql import DAY, HOUR, SAMPLES_WITH_NAMES

REQUEST_RATE_PEAKS = f"""
SELECT {HOUR} AS hour, count(*) AS requests, max(busy) AS peak_load, count(*) FILTER (busy > 60) AS over_limit
FROM (
    SELECT received_ms AS ts_ms, count(*) OVER (ORDER BY received_ms RANGE 59999 PRECEDING) AS busy
    FROM (SELECT DISTINCT response_id, received_ms FROM responses)
) GROUP BY 1
"""

POLL_CADENCE = f"""
SELECT name, count(*) AS polls, median(gap) AS median_gap_ms, max(gap) AS max_gap_ms,
    count(DISTINCT h) AS hours_covered, count(DISTINCT h) / ((max(h) - min(h)) / 3600 + 1) AS coverage
FROM (
    SELECT name, {HOUR} AS h, ts_ms - lag(ts_ms) OVER (PARTITION BY name ORDER BY ts_ms) AS gap
    FROM (SELECT DISTINCT name, ts_ms FROM {SAMPLES_WITH_NAMES})
) GROUP BY name
"""

COLLECTOR_OUTAGES = """
SELECT *, end_ms - start_ms AS duration_ms, (end_ms - start_ms) // 1100 - 1 AS missed_polls
FROM (SELECT lag(ts_ms) OVER (ORDER BY ts_ms) AS start_ms, ts_ms AS end_ms FROM samples)
WHERE end_ms - start_ms > 120000
"""

LATE_ARRIVALS = f"""
SELECT {DAY} AS day, count(*) AS sample_count, count(*) FILTER (lateness > 0) AS late,
    count(*) FILTER (lateness > 3600000) AS over_hour, count(*) FILTER (lateness > 86400000) AS over_day,
    max(lateness) AS max_lateness_ms
FROM (SELECT ts_ms, max(ts_ms) OVER (ORDER BY sample_id) - ts_ms AS lateness FROM samples) GROUP BY 1
"""

SERVER_ERROR_INCIDENTS = """
WITH events AS (
    SELECT DISTINCT response_id, name, received_ms,
        status >= 500 OR coalesce(content_type = 'text/html', false) AS failed
    FROM responses
), errors AS (
    SELECT received_ms, received_ms - lag(received_ms) OVER (ORDER BY received_ms) AS gap FROM events WHERE failed
), incidents AS (
    SELECT min(received_ms) AS start_ms, max(received_ms) + 120000 AS end_ms
    FROM (SELECT *, count(*) FILTER (gap >= 120000) OVER (ORDER BY received_ms) AS incident FROM errors)
    GROUP BY incident
)
SELECT start_ms, end_ms, count(*) FILTER (failed) AS errors, count(DISTINCT name) FILTER (failed) AS names_hit,
    count(*) FILTER (NOT failed) AS other_responses
FROM incidents JOIN events ON received_ms >= start_ms AND received_ms < end_ms GROUP BY 1, 2
"""

FAILURE_STREAKS = f"""
WITH numbered AS (
    SELECT response_id, name, outcome, status, count(*) FILTER (outcome = 'ok') OVER w AS run,
        lead(received_ms) OVER w AS next_ms
    FROM ({OUTCOMES}) WINDOW w AS (PARTITION BY name ORDER BY response_id)
)
SELECT name, min(response_id) AS first_response_id, max(response_id) AS last_response_id, count(*) AS failures,
    last(outcome ORDER BY response_id) AS last_outcome, last(status ORDER BY response_id) AS last_status,
    last(next_ms ORDER BY response_id) AS recovered_ms
FROM numbered WHERE outcome <> 'ok' GROUP BY name, run HAVING count(*) >= 3
"""

REACTIVATION_CANDIDATES = f"""
SELECT community_id, name, last_not_found_id, count(*) AS good_responses, max(received_ms) AS last_good_ms
FROM (
    SELECT *, max(response_id) FILTER (outcome = 'not_found') OVER (PARTITION BY name) AS last_not_found_id
    FROM ({OUTCOMES})
) JOIN communities USING (name)
WHERE outcome = 'ok' AND json_type(doc, '$.data.subscribers') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND coalesce(response_id > last_not_found_id, NOT is_active)
GROUP BY 1, 2, 3
"""

_DATA_OBJECTS = f"""
SELECT response_id, name, received_ms, json_extract(doc, '$.data')::MAP(VARCHAR, JSON) AS members
FROM ({OUTCOMES}) WHERE outcome = 'ok' AND json_type(doc, '$.data') = 'OBJECT'
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY day) AS that_day
    FROM (SELECT *, epoch_ms(received_ms)::DATE AS day FROM ({_DATA_OBJECTS}))
)
SELECT day, entry.key AS member,
    CASE coalesce(json_type(entry.value), 'NULL')
        WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS response_count, min(received_ms) AS first_ms, count(*) / max(that_day) AS share
FROM (SELECT day, received_ms, that_day, unnest(map_entries(members)) AS entry FROM used) GROUP BY 1, 2, 3
"""

TEXT_ATTRIBUTES = f"""
SELECT name, entry.key AS key, arg_max(json_extract_string(entry.value, '$'), response_id) AS value,
    (count(*) OVER (PARTITION BY name))::INT AS map_size
FROM (SELECT name, response_id, unnest(map_entries(members)) AS entry FROM ({_DATA_OBJECTS}))
WHERE json_type(entry.value) = 'VARCHAR' GROUP BY 1, 2
"""


def _salvage_count(member: str) -> str:
    body_suffix = f"""substr(body, instr(body, '"{member}"'))"""
    pattern = rf'^"{member}"[ \t\n\r]*:[ \t\n\r]*([0-9]{{1,18}})[ \t\n\r]*[,}}]'
    return (
        f"TRY_CAST(regexp_extract({body_suffix}, '{pattern}', 1) AS BIGINT) AS {member}"
    )


SALVAGE_BROKEN_BODIES = f"""
SELECT response_id, name, received_ms, {_salvage_count("subscribers")}, {_salvage_count("accounts_active")}
FROM ({OUTCOMES}) WHERE outcome = 'parse_error' AND coalesce(subscribers, accounts_active) IS NOT NULL
"""

SAMPLE_QUALITY_AUDIT = f"""
WITH checked AS (
    SELECT sample_id, community_id, {DAY} AS day, count(*) OVER (PARTITION BY {DAY}) AS that_day, [
        CASE WHEN name IS NULL THEN 'orphan' END,
        CASE WHEN subscribers IS NULL OR accounts_active IS NULL THEN 'null_count' END,
        CASE WHEN subscribers < 0 OR accounts_active < 0 THEN 'negative_count' END,
        CASE WHEN subscribers = 0 THEN 'zero_subscribers' END,
        CASE WHEN accounts_active > subscribers THEN 'active_over_subscribers' END,
        CASE WHEN created_utc <= 0 OR created_utc::HUGEINT * 1000 > ts_ms THEN 'bad_created' END,
        CASE WHEN row_number() OVER (PARTITION BY community_id, ts_ms ORDER BY sample_id) > 1 THEN 'repeated' END
    ] AS broken
    FROM samples LEFT JOIN communities USING (community_id)
)
SELECT day, rule, count(*) AS violations, count(DISTINCT community_id) AS community_count,
    min(sample_id) AS first_sample_id, count(*) / max(that_day) AS share
FROM (SELECT *, unnest(broken) AS rule FROM checked) WHERE rule IS NOT NULL GROUP BY 1, 2
"""

FROZEN_READINGS = """
SELECT community_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS sample_count,
    subscribers, accounts_active
FROM (
    SELECT *, row_number() OVER (PARTITION BY community_id ORDER BY ts_ms, sample_id)
        - row_number() OVER (PARTITION BY community_id, subscribers, accounts_active ORDER BY ts_ms, sample_id) AS run
    FROM samples WHERE subscribers IS NOT NULL AND accounts_active IS NOT NULL
) GROUP BY community_id, subscribers, accounts_active, run HAVING count(*) >= 5 AND max(ts_ms) - min(ts_ms) >= 3600000
"""

WATCHLIST_AUDIT = f"""
SELECT name,
    CASE WHEN is_active IS NULL THEN 'new'
        ELSE if(count(line_no) > 0, 'listed', 'unlisted') || if(is_active, '_active', '_inactive') END AS state,
    count(line_no) AS times_listed, min(line_no) AS first_line_no,
    count(*) OVER (
        PARTITION BY translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) - 1 AS case_twins
FROM (SELECT * FROM ({CLEAN_WATCHLIST}) FULL JOIN communities USING (name)) GROUP BY name, is_active
"""
