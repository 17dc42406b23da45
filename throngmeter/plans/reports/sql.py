"""Reference DuckDB SQL for the reports, run over the input tables. Tests compare job output against these queries."""

from throngmeter.plans.reports.activity import CHART_START, CHART_ZONE, FEATURED_NAMES

ACTIVE = "100 * avg(accounts_active::DOUBLE) / nullif(avg(subscribers::DOUBLE), 0)"
SAMPLE_ACTIVE = "100 * accounts_active::DOUBLE / nullif(subscribers, 0)"
RANKING_METRICS = f"""
min(subscribers) AS subscribers_min, max(subscribers) AS subscribers_max, {ACTIVE} AS active,
100 * min(accounts_active)::DOUBLE / nullif(avg(subscribers::DOUBLE), 0) AS active_min,
100 * max(accounts_active)::DOUBLE / nullif(avg(subscribers::DOUBLE), 0) AS active_max
"""
HOUR = "(floor(ts_ms / 3600000)::BIGINT * 3600)"
DAY = "epoch_ms(ts_ms)::DATE"
SAMPLES_WITH_NAMES = "samples JOIN communities USING (community_id)"


def _local_timestamp(ms: str, zone: str) -> str:
    return f"timezone('{zone}', timezone('UTC', epoch_ms({ms})))"


def _format_timestamp(ms: str, zone: str = "UTC") -> str:
    return f"strftime({_local_timestamp(ms, zone)}, '%Y-%m-%d %H:%M:%S')"


def active_where(condition: str) -> str:
    """Build the ``ACTIVE`` aggregate expression, filtered to the samples that match ``condition``."""
    return (
        f"100 * avg(accounts_active::DOUBLE) FILTER ({condition})"
        f" / nullif(avg(subscribers::DOUBLE) FILTER ({condition}), 0)"
    )


ACTIVITY_BY_COMMUNITY = f"""
SELECT name, {RANKING_METRICS} FROM {SAMPLES_WITH_NAMES} GROUP BY name ORDER BY active DESC NULLS LAST, name
"""

TOP_COMMUNITIES = f"""
SELECT row_number() OVER (ORDER BY active DESC NULLS LAST, name)::INT AS rank, name, active
FROM ({ACTIVITY_BY_COMMUNITY}) QUALIFY rank <= 10 ORDER BY rank
"""

ACTIVITY_SERIES = f"""
SELECT sample_id AS id, {_format_timestamp("ts_ms")} AS dt, {SAMPLE_ACTIVE} AS active
FROM {SAMPLES_WITH_NAMES} WHERE name = '{FEATURED_NAMES[0]}' ORDER BY id
"""

ACTIVITY_SERIES_LOCAL = f"""
SELECT sample_id AS id, name, {_format_timestamp("ts_ms", CHART_ZONE)} AS dt, {SAMPLE_ACTIVE} AS active FROM {SAMPLES_WITH_NAMES}
"""

HOURLY_ACTIVITY = f"SELECT name, {HOUR} AS hour, {ACTIVE} AS active FROM {SAMPLES_WITH_NAMES} GROUP BY 1, 2"

_NAME_COLUMNS = ", ".join(
    active_where(f"name = '{name}'") + f" AS {name}" for name in FEATURED_NAMES
)
HOURLY_MATRIX = f"""
SELECT dt_hour, {_format_timestamp("dt_hour * 1000")} AS dt, {_NAME_COLUMNS}
FROM (SELECT *, {HOUR} AS dt_hour FROM samples) LEFT JOIN communities USING (community_id)
WHERE dt_hour >= {CHART_START} GROUP BY dt_hour ORDER BY dt_hour
"""

_RANK_COLUMNS = ", ".join(
    active_where(f"rank = {rank}") + f" AS top_{rank}" for rank in range(1, 11)
)
TOP_TEN_BY_HOUR = f"""
SELECT dt_hour, {_format_timestamp("dt_hour * 1000", CHART_ZONE)} AS dt, {_RANK_COLUMNS}
FROM (SELECT *, {HOUR} AS dt_hour FROM samples)
LEFT JOIN communities USING (community_id) LEFT JOIN ({TOP_COMMUNITIES}) USING (name)
WHERE dt_hour >= {CHART_START} GROUP BY dt_hour ORDER BY dt_hour
"""

STALE_COMMUNITIES = """
SELECT community_id AS id, name, max(ts_ms) AS ts FROM communities LEFT JOIN samples USING (community_id)
WHERE is_active GROUP BY 1, 2 ORDER BY ts NULLS FIRST, id
"""

COLLECTION_STATUS = f"""
SELECT * FROM (SELECT count(*) AS total_records FROM samples) LEFT JOIN (
    SELECT name, {_format_timestamp("ts_ms")} AS datetime, accounts_active, subscribers
    FROM {SAMPLES_WITH_NAMES} ORDER BY sample_id DESC LIMIT 1
) ON true
"""

COMMUNITY_STATUS = f"""
SELECT name, is_active, count(sample_id) OVER (PARTITION BY name) AS total_records,
    {_format_timestamp("ts_ms")} AS datetime, accounts_active, subscribers
FROM communities LEFT JOIN samples USING (community_id)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY sample_id DESC) = 1
"""

SETTINGS_READOUT = "SELECT key, value FROM store_settings"

CALENDAR_ROLLUP = " UNION ALL ".join(f"""
    SELECT name, '{grain}' AS grain, date_trunc('{grain}', {DAY})::DATE AS period_start,
        count(*) AS sample_count, {RANKING_METRICS}
    FROM {SAMPLES_WITH_NAMES} GROUP BY 1, 2, 3
    """ for grain in ("day", "week", "month"))

ROLLING_ACTIVITY = f"""
SELECT name, hour,
    count(*) OVER d AS samples_24h,
    100 * avg(accounts_active) OVER d / nullif(avg(subscribers) OVER d, 0) AS active_24h,
    count(*) OVER w AS samples_7d,
    100 * avg(accounts_active) OVER w / nullif(avg(subscribers) OVER w, 0) AS active_7d
FROM (SELECT *, {HOUR} AS hour FROM {SAMPLES_WITH_NAMES})
WINDOW d AS (PARTITION BY name ORDER BY hour RANGE 23 * 3600 PRECEDING),
    w AS (PARTITION BY name ORDER BY hour RANGE 167 * 3600 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY name, hour) = 1
"""

HOURLY_GRID_FILLED = f"""
WITH observed AS (
    SELECT *, lead(hour) OVER w AS next_hour, lead(active) OVER w AS next_active
    FROM ({HOURLY_ACTIVITY}) WHERE active IS NOT NULL WINDOW w AS (PARTITION BY name ORDER BY hour)
)
SELECT name, hour, active, false AS interpolated FROM observed
UNION ALL
SELECT name, filled, active + (next_active - active) * (filled - hour) / (next_hour - hour), true
FROM (SELECT *, unnest(range(hour + 3600, next_hour, 3600)) AS filled FROM observed WHERE next_hour - hour <= 6 * 3600)
"""

SMOOTHED_ACTIVITY = f"""
WITH RECURSIVE observed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY hour) AS n FROM ({HOURLY_ACTIVITY}) WHERE active IS NOT NULL
), steps AS (
    SELECT name, hour, active, n, active AS smoothed FROM observed WHERE n = 1
    UNION ALL
    SELECT o.name, o.hour, o.active, o.n,
        pow(0.5, (o.hour - s.hour) / 21600) * s.smoothed + (1 - pow(0.5, (o.hour - s.hour) / 21600)) * o.active
    FROM steps s JOIN observed o ON o.name = s.name AND o.n = s.n + 1
)
SELECT name, hour, active, smoothed FROM steps
"""

CHART_POINTS = f"""
SELECT sample_id, name, ts_ms, active,
    row_number() OVER (PARTITION BY name, day ORDER BY ts_ms, sample_id) = 1 AS is_first,
    row_number() OVER (PARTITION BY name, day ORDER BY ts_ms DESC, sample_id DESC) = 1 AS is_last,
    row_number() OVER (PARTITION BY name, day ORDER BY active, ts_ms, sample_id) = 1 AS is_low,
    row_number() OVER (PARTITION BY name, day ORDER BY active DESC, ts_ms, sample_id) = 1 AS is_high
FROM (SELECT *, {DAY} AS day, {SAMPLE_ACTIVE} AS active FROM {SAMPLES_WITH_NAMES}) WHERE active IS NOT NULL
QUALIFY is_first OR is_last OR is_low OR is_high
"""

TIME_WEIGHTED_ACTIVITY = f"""
WITH standing AS (
    SELECT *,
        least(lead(ts_ms, 1, ts_ms) OVER (PARTITION BY name ORDER BY ts_ms, sample_id), ts_ms + 86400000) AS end_ms
    FROM {SAMPLES_WITH_NAMES} WHERE subscribers IS NOT NULL AND accounts_active IS NOT NULL
), pieces AS (
    SELECT *, least(end_ms, epoch_ms(day + 1)) - greatest(ts_ms, epoch_ms(day)) AS ms
    FROM (SELECT *, unnest([{DAY}, {DAY} + 1]) AS day FROM standing)
)
SELECT name, day, sum(ms)::BIGINT AS covered_ms,
    100 * sum(ms::DOUBLE * accounts_active) / nullif(sum(ms::DOUBLE * subscribers), 0) AS active
FROM pieces WHERE ms > 0 GROUP BY 1, 2
"""

WEEKLY_HEATMAP = f"""
SELECT cells.*, cells.active / nullif(usual.active, 0) AS vs_usual FROM (
    SELECT name, isodow(clock)::INT AS weekday, hour(clock)::INT AS local_hour,
        count(*) AS sample_count, {ACTIVE} AS active
    FROM (SELECT *, {_local_timestamp("ts_ms", "America/New_York")} AS clock FROM {SAMPLES_WITH_NAMES}) GROUP BY 1, 2, 3
) cells JOIN ({ACTIVITY_BY_COMMUNITY}) usual USING (name)
"""

PEAK_HOURS = f"""
SELECT name, count(*)::INT AS hours_seen,
    first(h ORDER BY audience DESC, h) AS peak_hour, max(audience) AS peak_accounts,
    first(h ORDER BY audience, h) AS quiet_hour, min(audience) AS quiet_accounts,
    max(audience) / nullif(min(audience), 0) AS swing
FROM (
    SELECT name, hour(epoch_ms(ts_ms))::INT AS h, avg(accounts_active) AS audience
    FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0 GROUP BY 1, 2
) GROUP BY name
"""

SEASONAL_ADJUSTMENT = f"""
WITH trended AS (
    SELECT *, avg(audience) OVER (
        PARTITION BY name ORDER BY hour RANGE BETWEEN 84 * 3600 PRECEDING AND 84 * 3600 FOLLOWING
    ) AS trend
    FROM (
        SELECT name, {HOUR} AS hour, avg(accounts_active) AS audience
        FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0 GROUP BY 1, 2
    )
)
SELECT *, audience / nullif(seasonal, 0) AS adjusted FROM (
    SELECT *, avg(audience / trend) FILTER (trend > 0) OVER (PARTITION BY name, hour(epoch_ms(hour * 1000))) AS seasonal
    FROM trended
)
"""

DAILY_LEADERBOARD = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY active DESC, name) AS rank
    FROM (SELECT name, {DAY} AS day, {ACTIVE} AS active FROM {SAMPLES_WITH_NAMES} GROUP BY 1, 2) WHERE active IS NOT NULL
), board AS (
    SELECT r.*, p.rank AS previous_rank
    FROM ranked r LEFT JOIN ranked p ON p.name = r.name AND p.day = r.day - 1 WHERE r.rank <= 10
)
SELECT day, rank::INT AS rank, name, active, previous_rank,
    (day - max(day) FILTER (coalesce(previous_rank, 11) > 10) OVER w + 1)::INT AS streak_days
FROM board WINDOW w AS (PARTITION BY name ORDER BY day)
"""

DAILY_CLOSINGS = f"""
SELECT name, {DAY} AS day, last(subscribers ORDER BY ts_ms, sample_id) AS closing
FROM {SAMPLES_WITH_NAMES} WHERE subscribers > 0 GROUP BY 1, 2
"""

SUBSCRIBER_GROWTH = f"""
SELECT *, (day - lag(day) OVER w)::INT AS days_since, closing - lag(closing) OVER w AS net_change,
    100 * (closing - lag(closing) OVER w)::DOUBLE / lag(closing) OVER w AS growth_pct
FROM ({DAILY_CLOSINGS}) WINDOW w AS (PARTITION BY name ORDER BY day)
"""

TRENDING_COMMUNITIES = f"""
SELECT row_number() OVER (ORDER BY active_latest / active_previous DESC, name) AS rank, *,
    active_latest / active_previous AS ratio
FROM (
    SELECT name, {active_where("days_ago BETWEEN 7 AND 13")} AS active_previous,
        {active_where("days_ago < 7")} AS active_latest
    FROM (SELECT *, (SELECT max({DAY}) FROM samples) - {DAY} AS days_ago FROM {SAMPLES_WITH_NAMES}) GROUP BY name
) WHERE active_latest IS NOT NULL AND active_previous > 0
"""

ACTIVITY_PERCENTILES = f"""
SELECT name, count(*) AS sample_count, quantile_cont(active, 0.05) AS p05, quantile_cont(active, 0.25) AS p25,
    quantile_cont(active, 0.5) AS p50, quantile_cont(active, 0.75) AS p75, quantile_cont(active, 0.95) AS p95
FROM (SELECT name, {SAMPLE_ACTIVE} AS active FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0 AND subscribers > 0) GROUP BY name
"""

SIZE_BAND_RANKING = f"""
SELECT *, row_number() OVER (PARTITION BY size_band ORDER BY active DESC, name) AS band_rank,
    count(*) OVER (PARTITION BY size_band) AS band_count, median(active) OVER (PARTITION BY size_band) AS band_median
FROM (
    SELECT name, ('1' || repeat('0', length(size::VARCHAR) - 1))::BIGINT AS size_band, active
    FROM (
        SELECT name, last(subscribers ORDER BY ts_ms, sample_id) FILTER (subscribers > 0) AS size, {ACTIVE} AS active
        FROM {SAMPLES_WITH_NAMES} GROUP BY name
    ) WHERE size IS NOT NULL AND active IS NOT NULL
)
"""

AGE_COHORTS = f"""
WITH founded AS (
    SELECT name, year(epoch_ms(created_utc * 1000))::INT AS founded_year
    FROM {SAMPLES_WITH_NAMES} WHERE created_utc > 0 AND created_utc <= ts_ms / 1000 GROUP BY name, created_utc
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, created_utc) = 1
)
SELECT founded_year, count(*) AS community_count, count(*) FILTER (NOT is_active) AS inactive_count,
    median(active) AS median_active, median(size) AS median_subscribers
FROM (SELECT name, is_active, {ACTIVE} AS active, avg(subscribers) AS size FROM {SAMPLES_WITH_NAMES} GROUP BY 1, 2)
JOIN founded USING (name) GROUP BY founded_year
"""

AUDIENCE_CONCENTRATION = f"""
WITH audiences AS (
    SELECT name, {DAY} AS day, avg(accounts_active) AS audience FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0 GROUP BY 1, 2
), differences AS (
    SELECT day, sum(abs(a.audience - b.audience)) AS apart FROM audiences a JOIN audiences b USING (day) GROUP BY day
)
SELECT day, count(*) AS community_count, sum(audience) AS total_audience,
    list_sum(max(audience, 10)) / nullif(sum(audience), 0) AS top_ten_share,
    apart / nullif(2 * count(*) * sum(audience), 0) AS gini
FROM audiences JOIN differences USING (day) GROUP BY day, apart
"""

LEADER_CORRELATION = f"""
WITH series AS (SELECT * FROM ({HOURLY_ACTIVITY}) WHERE active IS NOT NULL),
leading_series AS (SELECT * FROM series WHERE name IN (SELECT name FROM ({TOP_COMMUNITIES}) WHERE active IS NOT NULL))
SELECT l.name AS leader, s.name, count(*) AS shared_hours,
    CASE WHEN min(l.active) < max(l.active) AND min(s.active) < max(s.active)
        THEN corr(l.active, s.active) END AS correlation
FROM leading_series l JOIN series s ON s.hour = l.hour AND s.name <> l.name GROUP BY 1, 2 HAVING count(*) >= 24
"""

SURGE_EPISODES = f"""
WITH rated AS (
    SELECT *, baseline > 0 AND accounts_active >= 3 * baseline AS surges FROM (
        SELECT *, median(accounts_active) OVER (PARTITION BY name, hour(epoch_ms(ts_ms)) // 3) AS baseline
        FROM {SAMPLES_WITH_NAMES} WHERE accounts_active >= 0
    )
)
SELECT name, first(sample_id ORDER BY ts_ms, sample_id) AS first_sample_id,
    min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS sample_count,
    max(accounts_active) AS peak_accounts, max(accounts_active / baseline) AS peak_ratio
FROM (SELECT *, count(*) FILTER (NOT surges) OVER (PARTITION BY name ORDER BY ts_ms, sample_id) AS run FROM rated)
WHERE surges GROUP BY name, run
"""

_BEFORE_ONSET_FILTER = "ts_ms >= onset_ms - 604800000 AND ts_ms < onset_ms"
_AFTER_ONSET_FILTER = "ts_ms >= onset_ms AND ts_ms < onset_ms + 604800000"
QUARANTINE_IMPACT = f"""
WITH onsets AS (
    SELECT community_id, sample_id AS onset_id, ts_ms AS onset_ms FROM samples WHERE quarantine IS NOT NULL
    QUALIFY quarantine AND NOT lag(quarantine) OVER (PARTITION BY community_id ORDER BY ts_ms, sample_id)
)
SELECT name, onset_id AS sample_id, onset_ms,
    count(*) FILTER ({_BEFORE_ONSET_FILTER}) AS samples_before, count(*) FILTER ({_AFTER_ONSET_FILTER}) AS samples_after,
    {active_where(_BEFORE_ONSET_FILTER)} AS active_before, {active_where(_AFTER_ONSET_FILTER)} AS active_after
FROM {SAMPLES_WITH_NAMES} JOIN onsets USING (community_id) GROUP BY 1, 2, 3
"""

FUZZING_EFFECT = f"""
SELECT name, count(*) FILTER (fuzzed) AS fuzzed_samples, count(*) FILTER (NOT fuzzed) AS clear_samples,
    count(*) FILTER (fuzzed IS NULL) AS unknown_samples,
    {ACTIVE} AS active, {active_where("fuzzed")} AS active_fuzzed, {active_where("NOT fuzzed")} AS active_clear
FROM (SELECT *, accounts_active_is_fuzzed AS fuzzed FROM {SAMPLES_WITH_NAMES}) GROUP BY name
"""
