"""DuckDB reference queries for the quality log reports."""

QUALITY_ALERTS = """
SELECT run_id, stage,
       string_agg(DISTINCT check_name, ', ' ORDER BY check_name) FILTER (blocks) AS failed_checks,
       count(DISTINCT check_name) FILTER (blocks) AS failed_count,
       count(DISTINCT check_name) AS checks, min(checked_at) FILTER (blocks) AS first_failed_at
FROM (SELECT *, NOT passed AND severity = 'ERROR' AS blocks FROM quality_history)
GROUP BY run_id, stage HAVING bool_or(blocks)"""

QUALITY_SCORECARD = """
SELECT check_date, stage, count(*) AS checks, count(*) FILTER (passed) AS checks_passed,
       checks_passed / checks AS pass_rate
FROM (SELECT DISTINCT *, checked_at::DATE AS check_date FROM quality_history)
GROUP BY CUBE (check_date, stage) HAVING checks > 0"""

QUALITY_CHECK_DISPLAY = """
SELECT stage, check_name,
       replace(replace(replace(check_name, 'Bronze ', ''), 'Silver ', ''), 'Gold ', '')
           AS display_name,
       CASE WHEN check_name ILIKE '%rate%' OR check_name ILIKE '%difference%' THEN 'percent'
            WHEN check_name ILIKE '%freshness%' THEN 'minutes' ELSE 'count' END AS display_type,
       CASE WHEN isfinite(check_value) THEN check_value END AS check_value,
       CASE WHEN isfinite(threshold) THEN threshold END AS threshold, passed, checked_at
FROM (SELECT * FROM quality_history QUALIFY row_number() OVER (
    PARTITION BY stage, check_name
    ORDER BY checked_at DESC, passed, run_id DESC, check_value DESC NULLS LAST,
             threshold DESC NULLS LAST) = 1)"""

QUALITY_FAILURE_STREAKS = """
WITH numbered AS (
    SELECT *, count(*) FILTER (passed) OVER (
        PARTITION BY stage, check_name ORDER BY checked_at, passed
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passes_before
    FROM (SELECT DISTINCT * FROM quality_history))
SELECT stage, check_name, min(checked_at) FILTER (NOT passed) AS started_at,
       max(checked_at) FILTER (NOT passed) AS last_failed_at,
       count(*) FILTER (NOT passed) AS failures, min(checked_at) FILTER (passed) AS recovered_at
FROM numbered GROUP BY stage, check_name, passes_before HAVING failures > 0"""

QUALITY_METRIC_DRIFT = """
WITH finite AS (
    SELECT DISTINCT *, checked_at::DATE AS check_date FROM quality_history
    WHERE isfinite(check_value)),
compared AS (
    SELECT *, avg(check_value) OVER (
        PARTITION BY stage, check_name ORDER BY check_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline
    FROM finite)
SELECT stage, check_name, check_date, count(*) AS records, avg(check_value) AS mean_value,
       max(baseline) AS baseline_value, mean_value / nullif(baseline_value, 0) AS drift_ratio
FROM compared GROUP BY stage, check_name, check_date"""
