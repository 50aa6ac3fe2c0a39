"""Independent DuckDB SQL reference implementations of the run log queries."""

from millrace.functions.sql import seconds_between, strict_json_object

# ``records`` deduplicates the log records; ``attempts`` and ``task_runs`` aggregate them.
ATTEMPTS_CTE = f"""
WITH RECURSIVE records AS (
    SELECT DISTINCT *, log_level IN ('error', 'critical') AS is_error FROM task_logs
), attempts AS (
    SELECT dag_id, run_id, task_id, attempt, min(ts) AS started_at, max(ts) AS ended_at,
           {seconds_between("min(ts)", "max(ts)")} AS duration_s, count(*) AS records,
           count(*) FILTER (log_level = 'warning') AS warnings, bool_or(is_error) AS failed
    FROM records GROUP BY ALL
), task_runs AS (
    SELECT dag_id, run_id, task_id, min(started_at) AS started_at, max(ended_at) AS ended_at,
           last(failed ORDER BY attempt) AS failed, count(*) AS attempts,
           count(*) FILTER (attempts.failed) AS failed_attempts, max(attempt) AS last_attempt,
           coalesce(sum(duration_s) FILTER (attempts.failed), 0) AS lost_s
    FROM attempts GROUP BY dag_id, run_id, task_id
)"""

RUN_LOG_INGEST = rf"""
WITH placed AS (
    SELECT file_path, string_split_regex(body, '\r?\n') AS lines,
           regexp_extract(file_path, '^dag_id=([^/]+)/run_id=([^/]+)/task_id=([^/]+)/'
               || '(?:map_index=(\d{{1,9}})/)?attempt=(\d{{1,9}})\.log$',
               ['d', 'r', 't', 'm', 'a']) AS part,
           regexp_extract(file_path, '^dag_processor/\d{{4}}-\d\d-\d\d/[^/]+/(.+)\.log$', 1)
               AS source
    FROM log_files
), lines AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS record_no
    FROM placed WHERE part.d <> '' OR source <> ''
), timed AS (
    SELECT *, CASE WHEN {strict_json_object("line")} THEN line END ->> '$.timestamp' AS written,
           CASE WHEN regexp_full_match(
                    written, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z')
                THEN try_cast(written AS TIMESTAMPTZ) END AS ts,
           CASE WHEN ts IS NOT NULL THEN line END AS members
    FROM lines WHERE line <> ''
)
SELECT file_path, record_no, nullif(part.d, '') AS dag_id, nullif(part.r, '') AS run_id,
       nullif(part.t, '') AS task_id, nullif(part.m, '')::INT AS map_index,
       nullif(part.a, '')::INT AS attempt, nullif(source, '') AS source_file,
       ts IS NOT NULL AS readable, ts, members ->> '$.level' AS log_level,
       members ->> '$.event' AS event_text, members ->> '$.logger' AS logger,
       members ->> '$.error_detail[0].exc_type' AS exc_type
FROM timed
"""

RUN_LOG_REPORT = f"""
SELECT *, CASE WHEN arg_max(failed, attempt) OVER task_run THEN 'failed'
               WHEN bool_or(failed) OVER task_run THEN 'recovered' ELSE 'succeeded' END AS outcome
FROM (
    SELECT dag_id, run_id, task_id, map_index, attempt, min(ts) AS started_at, max(ts) AS ended_at,
           {seconds_between("min(ts)", "max(ts)")} AS duration_s, count(*) AS records,
           count(*) FILTER (log_level = 'warning') AS warnings,
           count(*) FILTER (log_level IN ('error', 'critical')) > 0 AS failed
    FROM ({RUN_LOG_INGEST}) WHERE readable AND attempt IS NOT NULL GROUP BY ALL
) WINDOW task_run AS (PARTITION BY dag_id, run_id, task_id, map_index)
"""

IMPORT_HEALTH = f"""
SELECT source_file, count(*) AS records, count(*) FILTER (log_level = 'warning') AS warnings,
       count(*) FILTER (is_error) AS errors, max(ts) AS last_seen,
       min(ts) FILTER (is_error) AS first_error_at, max(ts) FILTER (is_error) AS last_error_at,
       last(exc_type ORDER BY ts, file_path, record_no) FILTER (is_error) AS last_exc_type
FROM (SELECT *, log_level IN ('error', 'critical') AS is_error FROM ({RUN_LOG_INGEST}))
WHERE readable AND source_file IS NOT NULL GROUP BY source_file
"""

LOG_DELIVERY_AUDIT = f"""{ATTEMPTS_CTE}, shipped AS (
    SELECT dag_id, count(*) AS all_rows, max({seconds_between("ts", "shipped_at")}) AS max_delay_s
    FROM task_logs GROUP BY dag_id
), numbered AS (
    SELECT dag_id, count(*) AS present, max(record_no) AS highest
    FROM records GROUP BY dag_id, run_id, task_id, attempt
)
SELECT dag_id, sum(present)::BIGINT AS records, (all_rows - sum(present))::BIGINT AS repeats,
       sum(greatest(highest - present, 0))::BIGINT AS lost_records,
       (SELECT sum(greatest(last_attempt - attempts, 0))::BIGINT FROM task_runs
        WHERE task_runs.dag_id = numbered.dag_id) AS lost_attempts,
       max_delay_s
FROM numbered JOIN shipped USING (dag_id) GROUP BY dag_id, all_rows, max_delay_s
"""

ROUTE_RECORDS = """
SELECT dag_id, run_id, task_id, attempt, record_no,
       CASE WHEN signal_name IS NOT NULL THEN 'killed'
            WHEN log_level IN ('error', 'critical') THEN 'failed' ELSE 'routine' END AS branch
FROM task_logs
"""

ATTEMPT_SUMMARY = f"{ATTEMPTS_CTE} SELECT * FROM attempts"

RETRY_SUMMARY = f"""{ATTEMPTS_CTE}
SELECT dag_id, run_id, task_id, attempts, failed_attempts, last_attempt,
       CASE WHEN failed THEN 'failed' WHEN failed_attempts > 0 THEN 'recovered'
            ELSE 'succeeded' END AS outcome,
       {seconds_between("started_at", "ended_at")} AS elapsed_s
FROM task_runs
"""

TASK_RELIABILITY = f"""{ATTEMPTS_CTE}
SELECT dag_id, task_id, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       count(*) FILTER (NOT failed AND failed_attempts > 0) AS recovered_runs,
       sum(failed_attempts) / sum(attempts) AS failure_rate, sum(lost_s) AS lost_s
FROM task_runs GROUP BY dag_id, task_id
"""

RETRY_POLICY_AUDIT = f"""{ATTEMPTS_CTE}, earlier AS (
    SELECT dag_id, run_id, task_id, attempt + 1 AS attempt, ended_at AS earlier_end FROM attempts
)
SELECT dag_id, run_id, task_id, attempt, attempt > coalesce(retries, 0) + 1 AS over_limit,
       {seconds_between("earlier_end", "started_at")} AS wait_s,
       wait_s < coalesce(retry_delay_s, 300) AS too_soon
FROM attempts
LEFT JOIN earlier USING (dag_id, run_id, task_id, attempt)
LEFT JOIN dag_tasks USING (dag_id, task_id)
WHERE attempt > 1
"""

FAILURE_STREAKS = f"""{ATTEMPTS_CTE}, numbered AS (
    SELECT *, row_number() OVER in_time AS turn, lead(ended_at) OVER in_time AS next_end,
           row_number() OVER (PARTITION BY dag_id, task_id, failed ORDER BY started_at, run_id)
               AS turn_among_like
    FROM task_runs WINDOW in_time AS (PARTITION BY dag_id, task_id ORDER BY started_at, run_id)
)
SELECT dag_id, task_id, first(run_id ORDER BY turn) AS first_run_id,
       last(run_id ORDER BY turn) AS last_run_id, count(*) AS runs, min(started_at) AS started_at,
       last(next_end ORDER BY turn) AS recovered_at
FROM numbered WHERE failed GROUP BY dag_id, task_id, turn - turn_among_like
"""

TASK_SLOWDOWNS = f"""{ATTEMPTS_CTE}
SELECT dag_id, run_id, task_id, attempt, duration_s, median(micros) OVER recent / 1e6 AS baseline_s
FROM (SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros FROM attempts WHERE NOT failed)
WINDOW recent AS (PARTITION BY dag_id, task_id ORDER BY started_at, run_id, attempt
                  ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND micros > 2 * median(micros) OVER recent
"""

PEAK_CONCURRENCY = f"""{ATTEMPTS_CTE}, hours AS (
    SELECT epoch_us(started_at) AS low, epoch_us(ended_at) AS high,
           unnest(range(low // 3600000000 * 3600000000, high, 3600000000)) AS hour
    FROM attempts WHERE ended_at > started_at
), pieces AS (
    SELECT hour, greatest(low, hour) AS enters, least(high, hour + 3600000000) AS leaves FROM hours
), levels AS (
    SELECT hour, sum(change) OVER (PARTITION BY hour ORDER BY moment) AS active
    FROM (SELECT hour, unnest([enters, leaves]) AS moment, unnest([1, -1]) AS change FROM pieces)
)
SELECT make_timestamptz(hour) AS hour_start, count(*) AS attempts,
       (SELECT max(active)::BIGINT FROM levels WHERE levels.hour = pieces.hour) AS peak_active,
       sum(leaves - enters) / 1e6 AS busy_s
FROM pieces GROUP BY hour
"""

ERROR_DIGEST = f"""{ATTEMPTS_CTE}, failures AS (
    SELECT dag_id, ts, e.exc_type AS error_type, e.exc_value AS message, e.frames[-1] AS frame
    FROM (SELECT dag_id, ts, unnest(error_detail) AS e FROM records WHERE is_error)
    UNION ALL
    SELECT dag_id, ts, signal_name, event_text, NULL FROM records
    WHERE is_error AND coalesce(len(error_detail), 0) = 0
)
SELECT error_type, message, frame.filename AS frame_file, frame.lineno AS frame_line,
       frame.name AS frame_name, count(*) AS failures, count(DISTINCT dag_id) AS dag_count,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM failures GROUP BY ALL
"""

FREQUENT_LOG_MESSAGES = """
SELECT regexp_replace(event_text, '[0-9]+', '#', 'g') AS template, count(*) AS records
FROM task_logs GROUP BY ALL HAVING records * 200 >= (SELECT count(*) FROM task_logs)
"""

TASK_DURATIONS = f"""{ATTEMPTS_CTE}
SELECT dag_id, task_id, list(duration_s) AS all_values FROM attempts WHERE NOT failed GROUP BY ALL
"""

FAILURE_CASES = f"""{ATTEMPTS_CTE}
SELECT dag_id, run_id, task_id, failed FROM attempts
WHERE attempt = 1 AND started_at >= TIMESTAMPTZ '2026-04-24 00:00:00+00'
"""

DURATION_CASES = f"""{ATTEMPTS_CTE}
SELECT dag_id, run_id, task_id, attempt, duration_s AS actual_s,
       (SELECT median(duration_s) FROM attempts
        WHERE NOT failed AND ended_at < TIMESTAMPTZ '2026-04-24 00:00:00+00') AS training_median
FROM attempts WHERE NOT failed AND started_at >= TIMESTAMPTZ '2026-04-24 00:00:00+00'
"""
