"""Independent DuckDB SQL reference implementations of the employee queries."""

# ``files`` classifies each download, and ``records`` holds the records of the well-formed ones.
FILES_CTE = r"""
WITH bodies AS (
    SELECT file_id,
           CASE WHEN body = '' OR suffix(body, chr(10)) THEN body ELSE body || chr(10) END AS ended,
           regexp_replace(ended, '^\x{FEFF}', '') AS text,
           regexp_extract_all(text, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS tokens
    FROM employee_files WHERE http_status BETWEEN 200 AND 399 AND body IS NOT NULL
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM bodies
), fields AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           CASE WHEN prefix(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
               AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY place
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::INT AS record_no
    FROM tokens
), listed AS (
    SELECT file_id, record_no, list(field ORDER BY place) AS f
    FROM fields WHERE record_no > 0 GROUP BY ALL
), typed AS (
    SELECT file_id, record_no,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?\d+ *') THEN try_cast(f[1] AS BIGINT) END
               AS serial_number,
           f[2] AS company_name, f[3] AS employee_markme, f[4] AS description,
           CASE WHEN regexp_full_match(f[5], ' *[+-]?\d+ *') THEN try_cast(f[5] AS INT) END
               AS leave_days,
           len(f) <> 5 OR (f[1] IS NULL) <> (serial_number IS NULL)
               OR (f[5] IS NULL) <> (leave_days IS NULL) AS bad
    FROM listed
), well_formed AS (
    SELECT file_id FROM bodies
    WHERE coalesce(array_to_string(tokens, ''), '') = text
      AND file_id NOT IN (SELECT file_id FROM typed WHERE bad)
), records AS (
    SELECT * EXCLUDE (bad) FROM typed SEMI JOIN well_formed USING (file_id)
), bad_keys AS (
    SELECT file_id FROM (SELECT DISTINCT * EXCLUDE (record_no) FROM records)
    GROUP BY file_id HAVING count(*) > count(DISTINCT serial_number)
), files AS (
    SELECT file_id, row_number() OVER (ORDER BY fetched_at, file_id) AS turn,
           CASE WHEN file_id NOT IN (SELECT file_id FROM bodies) THEN 'download_failed'
                WHEN file_id NOT IN (FROM well_formed) THEN 'malformed'
                WHEN file_id IN (FROM bad_keys) THEN 'key_violation'
                ELSE 'loaded' END AS outcome
    FROM employee_files
), accepted AS (
    SELECT DISTINCT * EXCLUDE (record_no, outcome)
    FROM records JOIN files USING (file_id) WHERE outcome = 'loaded'
)"""

# ``accepted`` holds the deduplicated rows of the staged batches that have no key violations.
BATCHES_CTE = """
WITH accepted AS (
    SELECT *, dense_rank() OVER (ORDER BY logical_date, feed_id) AS turn
    FROM (SELECT DISTINCT * FROM employee_staging)
    WINDOW batch AS (PARTITION BY logical_date, feed_id)
    QUALIFY count(*) OVER batch = count(DISTINCT serial_number) OVER batch
)"""

# Append to either CTE above. ``merged`` is the table after upserting all accepted rows in order.
_MERGED_CTE = """, versions AS (
    SELECT *, 0 AS turn FROM employees UNION ALL BY NAME SELECT * FROM accepted
), merged AS (
    SELECT serial_number, first(company_name ORDER BY turn) AS company_name,
           last(employee_markme ORDER BY turn) AS employee_markme,
           last(description ORDER BY turn) AS description,
           last(leave_days ORDER BY turn) AS leave_days, first(cust_id ORDER BY turn) AS cust_id,
           CASE WHEN min(turn) > 0 THEN 'inserted' WHEN max(turn) > 0 THEN 'updated'
                ELSE 'untouched' END AS outcome
    FROM versions GROUP BY serial_number
)"""

EMPLOYEE_SYNC = f"{FILES_CTE}{_MERGED_CTE} SELECT * EXCLUDE (outcome) FROM merged"

EMPLOYEE_CSV_LOAD = f"{FILES_CTE} SELECT * FROM records"

EMPLOYEE_LOAD_AUDIT = f"""{FILES_CTE}{_MERGED_CTE}, effects AS (
    SELECT file_id, turn = min(turn) OVER (PARTITION BY serial_number) AS is_new FROM versions
)
SELECT file_id, outcome,
       CASE WHEN outcome IN ('loaded', 'key_violation')
            THEN (SELECT count(*) FROM records r WHERE r.file_id = files.file_id) END AS records,
       (SELECT count(*) FROM effects e WHERE e.file_id = files.file_id AND is_new) AS inserted,
       (SELECT count(*) FROM effects e WHERE e.file_id = files.file_id AND NOT is_new) AS updated
FROM files
"""

LANDED_COPIES = """
WITH marked AS (
    SELECT *, coalesce(http_status BETWEEN 200 AND 399 AND body IS NOT NULL, false) AS good
    FROM employee_files
)
SELECT url, count(*) AS downloads, count(*) FILTER (NOT good) AS failures,
       last(file_id ORDER BY fetched_at, file_id) FILTER (good) AS file_id,
       last(strlen(body) ORDER BY fetched_at, marked.file_id) FILTER (good) AS size_bytes,
       last(sha256(body) ORDER BY fetched_at, marked.file_id) FILTER (good) AS sha256
FROM marked GROUP BY url
"""

EMPLOYEE_DISTINCT_ROWS = (
    "SELECT *, count(*) AS copies FROM employee_staging GROUP BY ALL"
)

EMPLOYEE_KEY_VIOLATIONS = """
WITH counted AS (
    SELECT feed_id, logical_date, serial_number, count(*) AS row_count,
           count(DISTINCT (company_name, employee_markme, description, leave_days)) AS distinct_rows
    FROM employee_staging GROUP BY ALL
)
SELECT feed_id, logical_date, serial_number,
       CASE WHEN serial_number IS NULL THEN 'null_key' WHEN distinct_rows > 1 THEN 'conflict'
            ELSE 'exact_copy' END AS problem,
       row_count, distinct_rows
FROM counted WHERE serial_number IS NULL OR row_count > 1
"""

EMPLOYEE_UPSERT = f"{BATCHES_CTE}{_MERGED_CTE} SELECT * FROM merged"

EMPLOYEE_DATABASE_COPY = "SELECT * FROM employees"

EMPLOYEE_DATABASE_MERGE = (
    f"{BATCHES_CTE}{_MERGED_CTE} SELECT * EXCLUDE (outcome) FROM merged"
)

EMPLOYEE_CHANGE_FEED = f"""{BATCHES_CTE}{_MERGED_CTE}
SELECT serial_number, logical_date, feed_id,
       CASE WHEN lag(turn) OVER in_turn IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       employee_markme, description, leave_days,
       lag(employee_markme) OVER in_turn AS old_employee_markme,
       lag(description) OVER in_turn AS old_description,
       lag(leave_days) OVER in_turn AS old_leave_days
FROM versions
WINDOW in_turn AS (PARTITION BY serial_number ORDER BY turn)
QUALIFY turn > 0 AND (change_type = 'insert'
    OR employee_markme IS DISTINCT FROM old_employee_markme
    OR description IS DISTINCT FROM old_description OR leave_days IS DISTINCT FROM old_leave_days)
"""

EMPLOYEE_HISTORY = f"""{BATCHES_CTE}{_MERGED_CTE}, day_ends AS (
    SELECT *, (employee_markme, description, leave_days) AS state FROM versions
    QUALIFY turn = max(turn) OVER (PARTITION BY serial_number, logical_date)
), changes AS (
    SELECT * FROM day_ends
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY serial_number ORDER BY turn)
)
SELECT serial_number, (row_number() OVER in_turn)::INT AS version_no, logical_date AS valid_from,
       lead(logical_date) OVER in_turn AS valid_to, merged.company_name,
       changes.employee_markme, changes.description, changes.leave_days
FROM changes JOIN merged USING (serial_number)
WINDOW in_turn AS (PARTITION BY serial_number ORDER BY turn)
"""

EMPLOYEE_AS_OF = f"""{BATCHES_CTE}{_MERGED_CTE}
SELECT serial_number, merged.company_name, versions.employee_markme, versions.description,
       versions.leave_days
FROM versions JOIN merged USING (serial_number) WHERE turn = 0 OR logical_date <= DATE '2026-04-07'
QUALIFY turn = max(turn) OVER (PARTITION BY serial_number)
"""

EMPLOYEE_COMPANY_DRIFT = f"""{BATCHES_CTE}{_MERGED_CTE}
SELECT serial_number, merged.company_name AS stored_company,
       accepted.company_name AS delivered_company, logical_date, feed_id
FROM accepted JOIN merged USING (serial_number)
QUALIFY turn = max(turn) OVER (PARTITION BY serial_number)
    AND stored_company IS DISTINCT FROM delivered_company
"""

EMPLOYEE_STALE_ROWS = f"""{BATCHES_CTE}{_MERGED_CTE}
SELECT * FROM (
    SELECT serial_number, max(logical_date) AS last_seen,
           ((SELECT max(logical_date) FROM employee_staging) - last_seen)::INT AS idle_days
    FROM versions GROUP BY serial_number
) WHERE last_seen IS NULL OR idle_days >= 7
"""

COMPANY_LEAVE_SUMMARY = f"""{BATCHES_CTE}{_MERGED_CTE}
SELECT company_name, count(*) AS headcount, count(*) FILTER (outcome = 'inserted') AS new_hires,
       count(*) - count(leave_days) AS unknown_leave,
       coalesce(sum(leave_days), 0)::BIGINT AS total_leave, avg(leave_days) AS mean_leave,
       max(leave_days) AS max_leave
FROM merged GROUP BY company_name
"""
