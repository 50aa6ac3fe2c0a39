"""DuckDB batch queries for the expected output of each streaming job after all input is read."""

from millrace.plans.air_quality.sql import READINGS_CTE, RESPONSES_CTE
from millrace.plans.employees.sql import EMPLOYEE_SYNC, EMPLOYEE_UPSERT
from millrace.plans.orders.sql import DOCUMENTS_CTE
from millrace.plans.run_logs.sql import ATTEMPTS_CTE

ORDER_TOTALS_STREAM = f"""{DOCUMENTS_CTE}
SELECT account_id, day AS order_date, count(*) AS documents,
       count(*) FILTER (NOT valid) AS rejected,
       coalesce(sum(value) FILTER (valid), 0) AS total_order_value
FROM documents GROUP BY ALL
"""

EMPLOYEE_SYNC_STREAM = EMPLOYEE_SYNC

EMPLOYEE_LATE_BATCHES_STREAM = f"SELECT * EXCLUDE (outcome) FROM ({EMPLOYEE_UPSERT})"

AIR_QUALITY_INGEST_STREAM = f"{RESPONSES_CTE} SELECT * FROM entries"

AIR_QUALITY_ALERTS_STREAM = f"""{READINGS_CTE}
SELECT location_id, reading_time, logical_date, us_aqi FROM readings WHERE us_aqi > 150
"""

TASK_STATE_STREAM = f"""{ATTEMPTS_CTE}
SELECT dag_id, run_id, task_id, attempt, started_at, ended_at AS last_seen, records, failed
FROM attempts QUALIFY attempt = max(attempt) OVER (PARTITION BY dag_id, run_id, task_id)
"""

ERROR_RATE_STREAM = f"""{ATTEMPTS_CTE}, placed AS (
    SELECT dag_id, is_error, epoch_us(ts) // 1800000000 - unnest([0, 1]) AS half_hour FROM records
)
SELECT dag_id, make_timestamptz(half_hour * 1800000000) AS window_start, count(*) AS records,
       count(*) FILTER (is_error) AS errors, errors / count(*) AS error_rate
FROM placed GROUP BY dag_id, half_hour
"""

ERROR_BURSTS_STREAM = f"""{ATTEMPTS_CTE}, spaced AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY dag_id ORDER BY ts)) AS pause
    FROM records WHERE is_error
), numbered AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY dag_id ORDER BY ts) AS incident
    FROM spaced
)
SELECT dag_id, min(ts) AS first_at, max(ts) AS last_at, count(*) AS errors,
       count(signal_name) AS kills
FROM numbered GROUP BY dag_id, incident
"""
