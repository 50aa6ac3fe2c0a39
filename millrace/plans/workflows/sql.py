"""Independent DuckDB SQL reference implementations of the workflow queries."""

from millrace.functions.sql import seconds_between, strict_json, utc_date, week_start
from millrace.plans.run_logs.sql import ATTEMPTS_CTE

# ``runs`` summarizes each run, ``edges`` holds dependencies, ``closure`` their transitive closure.
WORKFLOWS_CTE = rf"""{ATTEMPTS_CTE}, runs AS (
    SELECT dag_id, run_id, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
           min(started_at) AS started_at, max(ended_at) AS ended_at,
           try_cast(regexp_extract(run_id, '^(?:scheduled|manual)__'
               || '(\d{{4}}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{{1,6}})?)\+00:00$', 1)
               AS TIMESTAMP) AS logical_time
    FROM task_runs GROUP BY dag_id, run_id
), scheduled AS (
    SELECT dag_id, start_date, coalesce(catchup, false) AS catchup, schedule = '@weekly' AS weekly
    FROM dags WHERE schedule IN ('@daily', '0 0 * * *', 'P1D', '@weekly')
), edges AS (
    SELECT child.dag_id, parent.task_id AS parent, child.task_id
    FROM dag_tasks child JOIN dag_tasks parent
      ON parent.dag_id = child.dag_id AND list_contains(child.upstream, parent.task_id)
), sizes AS (
    SELECT dag_id, count(*) AS size FROM dag_tasks GROUP BY dag_id
), closure AS (
    SELECT dag_id, parent AS origin, task_id, 1 AS hops FROM edges
    UNION
    SELECT dag_id, origin, edges.task_id, hops + 1
    FROM closure JOIN edges USING (dag_id) JOIN sizes USING (dag_id)
    WHERE edges.parent = closure.task_id AND hops < size
), latest_values AS (
    SELECT *, {strict_json("value_json")} AS value FROM passed_values
    QUALIFY row_number() OVER (
        PARTITION BY dag_id, run_id, task_id, value_key ORDER BY attempt DESC) = 1
)"""

RUN_SUMMARY = f"""{WORKFLOWS_CTE}
SELECT runs.* EXCLUDE (logical_time), {seconds_between("logical_time", "started_at")} AS lag_s,
       coalesce({seconds_between("started_at", "ended_at")} > timeout_minutes * 60.0, false)
           AS timed_out
FROM runs LEFT JOIN dags USING (dag_id)
"""

RUN_DATE_MACROS = f"""{WORKFLOWS_CTE}
SELECT dag_id, run_id,
       CASE WHEN logical_time IS NOT NULL THEN split_part(run_id, '__', 1) END AS run_type,
       strftime(logical_time, '%Y-%m-%d') AS ds, strftime(logical_time, '%Y%m%d') AS ds_compact,
       strftime(logical_time + INTERVAL 7 DAY, '%Y-%m-%d') AS ds_plus_7
FROM runs
"""

FAN_OUT_TASKS = """
SELECT *, 'task_' || item_no AS task_label, 'echo Task ' || item_no AS command
FROM (SELECT *, unnest(range(5))::INT AS item_no
      FROM (SELECT DISTINCT dag_id, run_id FROM task_logs))
"""


def _period_start(date_expr: str) -> str:
    return f"CASE WHEN weekly THEN {week_start(date_expr)} ELSE {date_expr} END"


_AS_OF = "DATE '2026-04-20'"

SELECT_DUE_RECORDS = f"""{WORKFLOWS_CTE}
SELECT dag_id, run_id, task_id, attempt, record_no, {_period_start(utc_date("ts"))} AS period_start
FROM records JOIN scheduled USING (dag_id)
WHERE coalesce(start_date <= {_AS_OF}, true) AND period_start <= {_period_start(_AS_OF)}
  AND CASE WHEN catchup THEN coalesce(period_start >= {_period_start("start_date")}, true)
           ELSE period_start = {_period_start(_AS_OF)} END
"""

MISSED_RUNS = f"""{WORKFLOWS_CTE}, due AS (
    SELECT dag_id, due_date,
           catchup OR due_date = max(due_date) OVER (PARTITION BY dag_id) AS will_run,
           'scheduled__' || due_date || 'T00:00:00+00:00' AS run_id
    FROM (SELECT *, DATE '2026-04-01' + unnest(range(30))::INT AS due_date FROM scheduled)
    WHERE coalesce(due_date >= start_date, true) AND (NOT weekly OR dayofweek(due_date) = 0)
)
SELECT dag_id, due_date, will_run FROM due ANTI JOIN runs USING (dag_id, run_id)
"""

TASK_LEVELS = f"""{WORKFLOWS_CTE}
SELECT dag_id, task_id, coalesce(max(hops), 0) < size AS runnable,
       CASE WHEN runnable THEN coalesce(max(hops), 0) END AS task_level
FROM dag_tasks JOIN sizes USING (dag_id) LEFT JOIN closure USING (dag_id, task_id)
GROUP BY dag_id, task_id, size
"""

TASK_DOWNSTREAM_CLOSURE = f"""{WORKFLOWS_CTE}
SELECT dag_id, origin AS task_id, closure.task_id AS downstream_task_id, min(hops) AS hops
FROM closure GROUP BY dag_id, origin, closure.task_id
"""

RUN_CRITICAL_PATH = f"""{WORKFLOWS_CTE}, timed AS (
    SELECT dag_id, run_id, task_id, epoch_us(ended_at) - epoch_us(started_at) AS own_us,
           count(*) OVER (PARTITION BY dag_id, run_id) AS size
    FROM task_runs
), chains AS (
    SELECT dag_id, run_id, task_id, [task_id] AS members, own_us AS total, false AS loops FROM timed
    UNION ALL
    SELECT timed.dag_id, timed.run_id, timed.task_id, list_append(members, timed.task_id),
           total + own_us, list_contains(members, timed.task_id)
    FROM chains
    JOIN edges ON edges.dag_id = chains.dag_id AND edges.parent = chains.task_id
    JOIN timed ON timed.dag_id = chains.dag_id AND timed.run_id = chains.run_id
              AND timed.task_id = edges.task_id
    WHERE NOT loops
), steps AS (
    SELECT dag_id, run_id, task_id, total, unnest(members) AS member FROM chains
), spoiled AS (
    SELECT dag_id, run_id, task_id FROM steps
    SEMI JOIN (SELECT dag_id, run_id, task_id AS member FROM chains WHERE loops)
        USING (dag_id, run_id, member)
), sound AS (
    SELECT *, total = max(total) OVER (PARTITION BY dag_id, run_id) AS longest
    FROM steps ANTI JOIN spoiled USING (dag_id, run_id, task_id)
)
SELECT dag_id, run_id, task_id, own_us, path_us, coalesce(critical, false) AS critical
FROM timed
LEFT JOIN (SELECT dag_id, run_id, task_id, max(total) AS path_us FROM sound GROUP BY ALL)
    USING (dag_id, run_id, task_id)
LEFT JOIN (SELECT dag_id, run_id, member AS task_id, bool_or(longest) AS critical
           FROM sound GROUP BY dag_id, run_id, member)
    USING (dag_id, run_id, task_id)
"""

BLOCKED_TASKS = f"""{WORKFLOWS_CTE}, ways AS (
    SELECT dag_id, run_id, task_id AS failed_task_id, task_id, 0 AS hops FROM task_runs WHERE failed
    UNION
    SELECT * FROM (
        SELECT dag_id, run_id, failed_task_id, edges.task_id, hops + 1
        FROM ways JOIN edges USING (dag_id) JOIN sizes USING (dag_id)
        WHERE edges.parent = ways.task_id AND hops < size
    ) ANTI JOIN task_runs USING (dag_id, run_id, task_id)
)
SELECT dag_id, run_id, failed_task_id, task_id AS blocked_task_id, min(hops) AS hops
FROM ways WHERE hops > 0 GROUP BY ALL
"""

TASK_HANDOFF_WAITS = f"""{WORKFLOWS_CTE}, ends AS (
    SELECT dag_id, run_id, task_id AS parent, ended_at AS parent_end FROM task_runs
)
SELECT dag_id, run_id, task_id, started_at, max(parent_end) AS ready_at,
       count(*) - count(parent_end) AS absent_upstream,
       {seconds_between("max(parent_end)", "started_at")} AS wait_s
FROM task_runs JOIN edges USING (dag_id, task_id) LEFT JOIN ends USING (dag_id, run_id, parent)
GROUP BY dag_id, run_id, task_id, started_at
"""

ATTACH_PASSED_VALUE = f"""{WORKFLOWS_CTE}, pushed AS (
    SELECT dag_id, run_id, attempt AS producer_attempt, value_json FROM latest_values
    WHERE task_id = 'push_task' AND value_key = 'message'
)
SELECT dag_id, run_id, task_id, producer_attempt, value_json
FROM task_runs LEFT JOIN pushed USING (dag_id, run_id)
"""

RETURNED_OUTPUTS = f"""{WORKFLOWS_CTE}, objects AS (
    SELECT dag_id, run_id, task_id, value AS object FROM latest_values
    WHERE value_key = 'return_value' AND json_type(value) = 'OBJECT'
), members AS (
    SELECT dag_id, run_id, task_id, e.key AS name, e.type AS kind, e.value ->> '$' AS text
    FROM objects, json_each(object) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY dag_id, run_id, task_id, e.key)
)
SELECT dag_id, run_id, task_id,
       max(try_cast(text AS DOUBLE))
           FILTER (name = 'total_order_value' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
           AS total_order_value,
       max(try_cast(text AS BIGINT)) FILTER (name = 'row_count' AND kind IN ('BIGINT', 'UBIGINT'))
           AS row_count,
       max(text) FILTER (name = 'output_path' AND kind = 'VARCHAR') AS output_path
FROM objects LEFT JOIN members USING (dag_id, run_id, task_id) GROUP BY ALL
"""

BRANCH_DECISIONS = f"""{WORKFLOWS_CTE}, decisions AS (
    SELECT dag_id, run_id, task_id AS parent,
           CASE WHEN json_type(value) = 'ARRAY' THEN value -> '$[*]' ELSE [value::JSON] END AS named
    FROM latest_values JOIN dag_tasks USING (dag_id, task_id)
    WHERE value_key = 'return_value' AND task_kind = 'branch'
)
SELECT dag_id, run_id, parent AS branch_task_id, task_id,
       len(list_filter(named, lambda n: json_type(n) = 'VARCHAR' AND (n ->> '$') = task_id)) > 0
           AS chosen,
       started_at IS NOT NULL AS ran
FROM decisions JOIN edges USING (dag_id, parent) LEFT JOIN task_runs USING (dag_id, run_id, task_id)
"""
