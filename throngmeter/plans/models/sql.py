"""DuckDB reference queries over the input tables, used by the tests to verify the closed-form models."""

from throngmeter.plans.reports.sql import DAILY_CLOSINGS, SAMPLES_WITH_NAMES

ROBUST_GROWTH_TREND = f"""
WITH closings AS ({DAILY_CLOSINGS}), slopes AS (
    SELECT name, median((b.closing - a.closing) / (b.day - a.day)) AS slope
    FROM closings a JOIN closings b USING (name) WHERE a.day < b.day GROUP BY name
)
SELECT name, count(*) AS day_count, slope, arg_max(closing, day) AS last_closing,
    greatest(arg_max(closing, day) + 30 * slope, 0) AS projected_30d
FROM closings JOIN slopes USING (name) GROUP BY name, slope
"""

SIZE_ACTIVITY_MODEL = f"""
WITH means AS (
    SELECT name, avg(subscribers) AS mean_subscribers, avg(accounts_active) AS mean_accounts
    FROM {SAMPLES_WITH_NAMES} WHERE subscribers > 0 AND accounts_active >= 0 GROUP BY name HAVING mean_accounts > 0
), fit AS (
    SELECT if(min(x) < max(x), regr_slope(y, x), 0) AS elasticity, avg(x) AS mean_x, avg(y) AS mean_y
    FROM (SELECT ln(mean_subscribers) AS x, ln(mean_accounts) AS y FROM means)
)
SELECT means.*, elasticity, exp(mean_y + elasticity * (ln(mean_subscribers) - mean_x)) AS expected_accounts,
    mean_accounts / expected_accounts AS liveliness
FROM means, fit
"""
