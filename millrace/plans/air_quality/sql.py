"""Independent DuckDB SQL reference implementations of the air quality queries."""

from millrace.functions.sql import strict_json, strict_json_object
from millrace.sources.datasets import MEASURES

_MEASURES = ", ".join(MEASURES)

# ``readings`` holds each location's current hourly readings; ``cells`` unpivots them by measure.
READINGS_CTE = f"""
WITH readings AS (
    SELECT *, reading_time::DATE AS reading_date, count(*) OVER same_hour AS snapshots
    FROM (SELECT DISTINCT * FROM aq_snapshots)
    WINDOW same_hour AS (PARTITION BY location_id, reading_time)
    QUALIFY logical_date = max(logical_date) OVER same_hour
), cells AS (
    FROM readings UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURES}))
)"""

_VALID_SERIES_PREDICATE = " AND ".join(
    f"""(json_type(hourly, '$.{name}') IS NULL OR (
        json_type(hourly, '$.{name}') = 'ARRAY'
        AND json_array_length(hourly, '$.{name}') = len(times)
        AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], json_type(hourly, '$.{name}[*]'))
        AND NOT list_has_any({name}, ['inf'::DOUBLE, '-inf'::DOUBLE])))"""
    for name in MEASURES
)
_SERIES_COLUMNS = ", ".join(
    f"try_cast(hourly ->> '$.{name}[*]' AS DOUBLE[]) AS {name}" for name in MEASURES
)
_UNNESTED_COLUMNS = ", ".join(f"unnest({name}) AS {name}" for name in MEASURES)

# ``usable`` holds the valid responses, ``entries`` unnests them into hourly rows, and ``latest``
# selects the most recent response per location and logical date.
RESPONSES_CTE = rf"""
WITH parsed AS (
    SELECT response_id, location_id, logical_date, fetched_at,
           {strict_json("body")} -> '$.hourly' AS hourly,
           hourly ->> '$.time[*]' AS times, {_SERIES_COLUMNS}
    FROM aq_responses WHERE http_status BETWEEN 200 AND 399
), usable AS (
    SELECT * FROM parsed
    WHERE json_type(hourly, '$.time') = 'ARRAY' AND {_VALID_SERIES_PREDICATE}
      AND len(times) = len(list_filter(times, lambda t:
          regexp_full_match(t, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
          AND try_cast(t[:10] AS DATE) >= DATE '0001-01-01'))
), entries AS (
    SELECT response_id, generate_subscripts(times, 1)::INT AS entry_no, location_id, logical_date,
           (unnest(times) || ':00')[:19]::TIMESTAMP AS reading_time, {_UNNESTED_COLUMNS}
    FROM usable
), latest AS (
    SELECT response_id FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY location_id, logical_date ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

AIR_QUALITY_INGEST = f"""{RESPONSES_CTE}
SELECT * EXCLUDE (response_id, entry_no) FROM entries SEMI JOIN latest USING (response_id)
"""

AIR_QUALITY_RERUN = f"""{AIR_QUALITY_INGEST}
UNION ALL
SELECT * FROM aq_snapshots ANTI JOIN usable USING (location_id, logical_date)
"""

USABLE_RESPONSES = f"""{RESPONSES_CTE}
SELECT response_id, location_id, logical_date,
       CASE WHEN response_id IN (FROM latest) THEN 'snapshot' ELSE 'superseded' END AS outcome,
       len(times)::INT AS hours
FROM usable
"""

AIR_QUALITY_FETCH = f"""
WITH tries AS (
    SELECT *, row_number() OVER (
               PARTITION BY location_id, logical_date
               ORDER BY fetched_at, response_id)::INT AS tries,
           coalesce(http_status BETWEEN 200 AND 399, false) AND {strict_json_object("body")}
               AS succeeded,
           (CASE WHEN succeeded THEN body END) -> '$.hourly.time' AS times
    FROM aq_responses
)
SELECT location_id, logical_date, tries, succeeded, response_id, http_status,
       CASE WHEN json_type(times) = 'ARRAY' THEN json_array_length(times)::INT END AS hours
FROM tries WHERE tries <= 4
WINDOW request AS (PARTITION BY location_id, logical_date)
QUALIFY tries = coalesce(min(tries) FILTER (succeeded) OVER request, max(tries) OVER request)
"""

AIR_QUALITY_PREVIEW = """
SELECT row_number() OVER (ORDER BY location_id, reading_time)::INT AS row_no,
       count(*) OVER () AS table_rows, *
FROM aq_snapshots WHERE logical_date = (SELECT max(logical_date) FROM aq_snapshots)
QUALIFY row_no <= 5
"""

AIR_QUALITY_CURRENT = f"""{READINGS_CTE}
SELECT location_id, reading_time, logical_date, snapshots, {_MEASURES} FROM readings
"""

AIR_QUALITY_DAILY_STATS = f"""{READINGS_CTE}
SELECT location_id, reading_date, measure, count(value) AS hours, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL
"""

AIR_QUALITY_INGEST_ANALYSIS = AIR_QUALITY_DAILY_STATS.replace(
    "aq_snapshots", f"({AIR_QUALITY_RERUN})"
)

AIR_QUALITY_ROLLING_MEANS = f"""{READINGS_CTE}, spans AS (
    SELECT own.reading_time AS at_time, past.*,
           past.reading_time > own.reading_time - INTERVAL 8 HOUR AS recent
    FROM readings own JOIN readings past USING (location_id)
    WHERE past.reading_time <= own.reading_time
      AND past.reading_time > own.reading_time - INTERVAL 24 HOUR
)
SELECT location_id, at_time AS reading_time,
       CASE WHEN count(pm2_5) >= 18 THEN avg(pm2_5) END AS pm2_5_24h,
       CASE WHEN count(pm10) >= 18 THEN avg(pm10) END AS pm10_24h,
       CASE WHEN count(ozone) FILTER (recent) >= 6 THEN avg(ozone) FILTER (recent) END AS ozone_8h
FROM spans GROUP BY location_id, at_time
"""

AIR_QUALITY_EPISODES = f"""{READINGS_CTE}, marked AS (
    SELECT *, coalesce(lag(us_aqi) OVER in_time > 100
               AND lag(reading_time) OVER in_time = reading_time - INTERVAL 1 HOUR,
               false) AS goes_on
    FROM readings WINDOW in_time AS (PARTITION BY location_id ORDER BY reading_time)
), labelled AS (
    SELECT *, max(reading_time) FILTER (NOT goes_on) OVER (
               PARTITION BY location_id ORDER BY reading_time) AS first_time
    FROM marked WHERE us_aqi > 100
)
SELECT location_id, first_time, max(reading_time) AS last_time, count(*) AS hours,
       max(us_aqi) AS peak_aqi, first(reading_time ORDER BY us_aqi DESC, reading_time) AS peak_time
FROM labelled GROUP BY ALL
"""

AIR_QUALITY_GAP_FILL = f"""{READINGS_CTE}, observed AS (
    SELECT location_id, reading_time AS seen, pm2_5 FROM readings
    WHERE pm2_5 IS NOT NULL AND reading_time = date_trunc('hour', reading_time)
), grid AS (
    SELECT location_id, unnest(generate_series(min(seen), max(seen), INTERVAL 1 HOUR)) AS hour
    FROM observed GROUP BY location_id
)
SELECT grid.location_id, hour AS reading_time,
       CASE WHEN a.seen = b.seen THEN a.pm2_5
            WHEN b.seen - a.seen <= INTERVAL 6 HOUR
            THEN a.pm2_5 + (b.pm2_5 - a.pm2_5) * epoch(hour - a.seen) / epoch(b.seen - a.seen)
       END AS pm2_5,
       CASE WHEN a.seen = b.seen THEN 'observed'
            WHEN b.seen - a.seen <= INTERVAL 6 HOUR THEN 'filled' ELSE 'missing' END AS origin
FROM grid
ASOF JOIN observed a ON a.location_id = grid.location_id AND a.seen <= hour
ASOF JOIN observed b ON b.location_id = grid.location_id AND b.seen >= hour
"""

AIR_QUALITY_CORRELATIONS = f"""{READINGS_CTE}, pollutants AS (
    SELECT *, list_position({list(MEASURES[:6])}, measure) AS place FROM cells
), pairs AS (
    SELECT location_id, a.measure AS measure_a, b.measure AS measure_b,
           CASE WHEN b.value IS NOT NULL THEN a.value END AS x,
           CASE WHEN a.value IS NOT NULL THEN b.value END AS y
    FROM pollutants a JOIN pollutants b USING (location_id, reading_time) WHERE a.place < b.place
)
SELECT location_id, measure_a, measure_b, count(x) AS hours,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
            THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
"""

SNAPSHOT_MANIFEST = f"""
SELECT logical_date,
       'snapshots/air_quality_' || strftime(logical_date, '%Y%m%d') || '.parquet' AS snapshot_name,
       sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
       count(DISTINCT location_id) AS locations,
       min(reading_time) AS first_time, max(reading_time) AS last_time,
       sum(8 - list_count([{_MEASURES}]))::BIGINT AS null_values
FROM (SELECT *, count(*) AS copies FROM aq_snapshots GROUP BY ALL)
GROUP BY logical_date
"""

AIR_QUALITY_MISSING_SNAPSHOTS = """
WITH calendar AS (
    SELECT unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY))::DATE
        AS logical_date
    FROM aq_snapshots
), expected AS (
    SELECT location_id, unnest((SELECT list(logical_date) FROM calendar)) AS logical_date
    FROM aq_locations
), missing AS (
    SELECT *, logical_date - row_number() OVER (PARTITION BY location_id ORDER BY logical_date)::INT
        AS stretch
    FROM expected ANTI JOIN aq_snapshots USING (location_id, logical_date)
)
SELECT location_id, min(logical_date) AS first_date, max(logical_date) AS last_date,
       count(*)::INT AS missing_days
FROM missing GROUP BY location_id, stretch
"""

AIR_QUALITY_REVISIONS = f"""
WITH changes AS (
    SELECT location_id, logical_date, measure, abs(value - lag(value) OVER (
               PARTITION BY location_id, reading_time, measure ORDER BY logical_date)) AS change
    FROM (SELECT DISTINCT * FROM aq_snapshots)
    UNPIVOT INCLUDE NULLS (value FOR measure IN ({_MEASURES}))
)
SELECT location_id, logical_date, measure, count(*) AS hours,
       count(*) FILTER (change <> 0) AS changed_hours, avg(change) AS mean_change,
       max(change) AS max_change
FROM changes WHERE change IS NOT NULL GROUP BY ALL
"""

AIR_QUALITY_WORST_LOCATIONS = f"""{READINGS_CTE}, peaks AS (
    SELECT reading_date, location_id, max(us_aqi) AS peak_aqi, count(*) AS hours
    FROM readings WHERE us_aqi IS NOT NULL GROUP BY ALL
)
SELECT reading_date,
       row_number() OVER (PARTITION BY reading_date ORDER BY peak_aqi DESC, location_id)::INT
           AS place,
       location_id, location_name, area, peak_aqi, hours
FROM peaks LEFT JOIN aq_locations USING (location_id) QUALIFY place <= 10
"""

AIR_QUALITY_AREA_BANDS = f"""{READINGS_CTE}
SELECT CASE grouping(area, reading_date) WHEN 0 THEN 'area_day' WHEN 1 THEN 'area' ELSE 'all' END
           AS grain,
       area, reading_date, count(DISTINCT location_id) AS locations,
       count(*) FILTER (us_aqi <= 50) AS good_hours,
       count(*) FILTER (us_aqi > 50 AND us_aqi <= 100) AS moderate_hours,
       count(*) FILTER (us_aqi > 100 AND us_aqi <= 150) AS sensitive_hours,
       count(*) FILTER (us_aqi > 150) AS unhealthy_hours,
       count(*) FILTER (us_aqi IS NULL) AS unrated_hours
FROM readings LEFT JOIN aq_locations USING (location_id)
GROUP BY ROLLUP (area, reading_date) HAVING count(*) > 0
"""

AREA_VALUES = f"""{READINGS_CTE}
SELECT area, measure, list(value) AS all_values
FROM cells LEFT JOIN aq_locations USING (location_id) WHERE value IS NOT NULL GROUP BY ALL
"""

AIR_QUALITY_NEIGHBOR_CHECK = f"""{READINGS_CTE}, daily AS (
    SELECT location_id, reading_date, radians(latitude) AS lat, radians(longitude) AS lon,
           avg(pm2_5) AS own_mean
    FROM readings JOIN aq_locations USING (location_id)
    WHERE pm2_5 IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT a.location_id, a.reading_date, a.own_mean, count(b.own_mean) AS neighbors,
       avg(b.own_mean) AS neighbor_mean
FROM daily a LEFT JOIN daily b ON a.reading_date = b.reading_date AND a.location_id <> b.location_id
 AND 2 * 6371 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
     + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 50
GROUP BY ALL
"""

DAILY_CYCLES = f"""{READINGS_CTE}, hourly AS (
    SELECT location_id, hour(reading_time) AS hour, avg(pm2_5) AS mean
    FROM readings WHERE pm2_5 IS NOT NULL GROUP BY ALL
)
SELECT location_id, avg(mean) AS mean_level, list(mean ORDER BY hour) AS cycle
FROM hourly GROUP BY location_id HAVING count(*) = 24 AND mean_level > 0
"""

FORECAST_CASES = f"""{READINGS_CTE}
SELECT location_id, own.reading_time, own.pm2_5 AS actual, past.pm2_5 AS baseline
FROM readings own JOIN readings past USING (location_id)
WHERE own.reading_time = past.reading_time + INTERVAL 24 HOUR
  AND own.reading_time >= TIMESTAMP '2026-04-13' AND actual IS NOT NULL AND baseline IS NOT NULL
"""

FINE_SHARE_IN_STEPS = """
SELECT location_id, logical_date, reading_time, pm2_5 / pm10 AS fine_share
FROM aq_snapshots WHERE pm2_5 IS NOT NULL AND pm10 > 0
"""
