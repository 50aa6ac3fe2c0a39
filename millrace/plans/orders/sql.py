"""Independent DuckDB SQL reference implementations of the order queries."""

from millrace.functions.sql import strict_json_object, utc_date, week_start

# ``documents`` has one row per document, and ``lines`` one per order of a valid document.
DOCUMENTS_CTE = f"""
WITH received AS (
    SELECT DISTINCT *, {strict_json_object("payload")} AS is_object FROM order_docs
), entries AS (
    SELECT doc_id, e.key AS order_id, min(e.id) AS place,
           arg_max(e.type, e.id) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           arg_max(e.value::VARCHAR, e.id) AS written
    FROM received, json_each(CASE WHEN is_object THEN payload ELSE '{{}}' END) e
    GROUP BY ALL
), documents AS (
    SELECT doc_id, account_id, created_at, received_at, {utc_date("created_at")} AS day,
           is_object AND coalesce(bool_and(
               is_number AND abs(try_cast(written AS DOUBLE)) < 1e15), true) AS valid,
           count(order_id) AS order_count,
           coalesce(list(try_cast(written AS DOUBLE) ORDER BY place)
                    FILTER (order_id IS NOT NULL), []) AS amounts,
           coalesce(sum(try_cast(written AS DECIMAL(38, 2))), 0) AS value
    FROM received LEFT JOIN entries USING (doc_id)
    GROUP BY doc_id, account_id, created_at, received_at, is_object
), lines AS (
    SELECT doc_id, order_id, account_id, created_at, try_cast(written AS DOUBLE) AS amount
    FROM documents LEFT JOIN entries USING (doc_id)
    WHERE valid
)"""

ORDER_TOTALS = f"""{DOCUMENTS_CTE}
SELECT doc_id, valid,
       CASE WHEN valid THEN order_count END AS order_count,
       CASE WHEN valid THEN list_reduce(list_prepend(0::DOUBLE, amounts), lambda a, b: a + b) END
           AS total_order_value,
       'Total order value is: ' || printf('%.2f', total_order_value) AS report_line
FROM documents
"""

ORDER_GRAND_TOTAL = f"""{DOCUMENTS_CTE}
SELECT count(*) AS documents, count(*) FILTER (NOT valid) AS rejected,
       coalesce(sum(order_count) FILTER (valid), 0)::BIGINT AS order_count,
       coalesce(sum(value) FILTER (valid), 0) AS total_order_value,
       'Total order value is: ' || total_order_value AS report_line
FROM documents
"""

ORDER_LINES = f"{DOCUMENTS_CTE} SELECT * FROM lines"

ORDER_CURRENT_AMOUNTS = f"""{DOCUMENTS_CTE}
SELECT account_id, order_id,
       last(amount ORDER BY created_at NULLS FIRST, doc_id) AS amount,
       first(amount ORDER BY created_at NULLS FIRST, doc_id) AS first_amount,
       last(doc_id ORDER BY created_at NULLS FIRST, doc_id) AS doc_id,
       count(*) AS versions
FROM lines WHERE order_id IS NOT NULL
GROUP BY account_id, order_id
"""

ASSIGN_PERIODS = f"""
SELECT DISTINCT doc_id, {utc_date("created_at")} AS day_start, day_start + 1 AS day_end,
       {week_start("day_start")} AS week_start, week_start + 7 AS week_end,
       {utc_date("received_at")} >= day_end AS late
FROM order_docs
"""

ORDER_PERIOD_TOTALS = f"""{DOCUMENTS_CTE}, periods AS (
    SELECT 'day' AS period_kind, day AS period_start, 1 AS days, * FROM documents
    UNION ALL
    SELECT 'week', {week_start("day")}, 7, * FROM documents
)
SELECT period_kind, period_start, count(*) AS documents, sum(order_count)::BIGINT AS order_count,
       sum(value) AS total_order_value,
       coalesce(sum(value) FILTER ({utc_date("received_at")} >= period_start + days), 0)
           AS late_value
FROM periods WHERE valid AND day IS NOT NULL
GROUP BY period_kind, period_start
"""

ORDER_TOP_ACCOUNTS = f"""{DOCUMENTS_CTE}, weekly AS (
    SELECT {week_start("day")} AS week_start, account_id, count(*) AS documents,
           sum(value) AS total_order_value
    FROM documents WHERE valid AND day IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY total_order_value DESC, account_id)::INT AS place,
       account_id, documents, total_order_value
FROM weekly QUALIFY place <= 10
"""

ORDER_ACCOUNT_TOTALS = f"""{DOCUMENTS_CTE}
SELECT account_id, sum(value) AS total_order_value FROM documents WHERE valid GROUP BY account_id
"""

ORDER_REJECTIONS = f"""{DOCUMENTS_CTE}
SELECT account_id,
       CASE WHEN doc_id IN (SELECT doc_id FROM received WHERE payload IS NULL)
            THEN 'missing_payload'
            WHEN doc_id IN (SELECT doc_id FROM received WHERE NOT is_object)
            THEN 'not_a_json_object'
            WHEN doc_id IN (SELECT doc_id FROM entries WHERE NOT is_number)
            THEN 'amount_not_a_number'
            ELSE 'amount_too_large' END AS problem,
       count(*) AS documents, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, max(doc_id) AS example_doc_id
FROM documents WHERE NOT valid GROUP BY account_id, problem
"""

EXACT_DISTINCT_ORDERS = f"""{DOCUMENTS_CTE}, dated AS (
    SELECT *, {utc_date("created_at")} AS day FROM lines WHERE created_at IS NOT NULL
), periods AS (
    SELECT 'day' AS period_kind, day AS period_start, * FROM dated
    UNION ALL SELECT 'week', {week_start("day")}, * FROM dated
    UNION ALL SELECT 'all', NULL, * FROM dated
)
SELECT period_kind, period_start, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT account_id) AS distinct_accounts
FROM periods GROUP BY period_kind, period_start
"""
