"""DuckDB SQL for the expected store contents after each job."""

from loamline.queries.inputs_sql import PIPELINE_CTES, WITH_LATE_BATCH, WITH_READINGS

STORE_BY_SENSOR = f"""{WITH_READINGS}
SELECT date, sensor_id, reading_type, count(*) AS stored_rows,
    count(*) FILTER (anomalous_reading) AS anomalous_rows, avg(value_corrected) AS mean_corrected
FROM scored GROUP BY ALL
"""

STORE_BY_DATE = f"""{WITH_READINGS}
SELECT date, reading_type, count(*) AS stored_rows, count(DISTINCT sensor_id) AS sensors,
    count(*) FILTER (anomalous_reading) AS anomalous_rows, avg(value_corrected) AS mean_corrected
FROM scored GROUP BY ALL
"""

READ_STORE_WEEK = f"""{WITH_READINGS}
SELECT sensor_id, count(*) AS row_count, count(DISTINCT date) AS days_observed,
    count(*) FILTER (anomalous_reading) AS anomalous_rows, avg(value_corrected) AS mean_corrected,
    arg_max(rolling_7d, date) AS last_rolling_7d
FROM processed
WHERE reading_type = 'soil_moisture' AND date BETWEEN DATE '2025-03-17' AND DATE '2025-03-23'
GROUP BY sensor_id
"""

REPLAY_DAILY_BATCHES = f"""
WITH delivered AS (SELECT *, left(source_file, 10) AS batch, 1 AS feed_no FROM readings), {PIPELINE_CTES}
SELECT * EXCLUDE (batch, feed_no), batch AS delivery_day FROM merged
"""

REBUILD_FULL_HISTORY = f"""
WITH delivered AS (
    SELECT *, 1 AS batch, 1 AS feed_no FROM readings
    UNION ALL BY NAME
    SELECT *, 1 AS batch, 2 AS feed_no FROM backfill_readings
), {PIPELINE_CTES}
SELECT * EXCLUDE (batch, feed_no), feed_no = 2 AS from_backfill FROM processed
"""

MERGE_LATE_BATCH = f"""{WITH_LATE_BATCH}
SELECT * EXCLUDE (batch, feed_no), batch AS batch_no FROM merged
"""

UPSERT_CORRECTED_READINGS = f"""{WITH_LATE_BATCH},
judged AS (
    SELECT *,
        CASE WHEN max(batch) OVER same_key = 1 THEN 'untouched'
            WHEN min(batch) OVER same_key = 2 THEN 'inserted'
            WHEN min(value) OVER same_key = max(value) OVER same_key THEN 'confirmed'
            ELSE 'updated' END AS action
    FROM clean WINDOW same_key AS (PARTITION BY sensor_id, timestamp, reading_type)
)
SELECT sensor_id, timestamp, reading_type, value, value_calibrated, date, source_file, action
FROM judged WHERE (batch = 2) = (action IN ('inserted', 'updated'))
"""

REPLACE_SERIES_DAYS = f"""{WITH_LATE_BATCH}
SELECT date, sensor_id, reading_type, batch AS batch_no, count(*) AS stored_rows,
    min(value) AS min_value, max(value) AS max_value
FROM clean GROUP BY date, sensor_id, reading_type, batch
QUALIFY batch = max(batch) OVER (PARTITION BY date, sensor_id, reading_type)
"""

REFRESH_DAILY_TRENDS = f"""{WITH_LATE_BATCH},
counted AS (
    SELECT * FROM timed
    QUALIFY batch = min(batch) OVER (PARTITION BY sensor_id, timestamp, reading_type)
),
days AS (
    SELECT sensor_id, reading_type, date, count(*) AS row_count,
        count(*) FILTER (batch = 2) AS added_rows, avg(value_calibrated) AS daily_avg
    FROM counted GROUP BY ALL
)
SELECT *, avg(daily_avg) OVER week AS rolling_7d FROM days
WINDOW week AS (PARTITION BY sensor_id, reading_type ORDER BY date ROWS 6 PRECEDING)
QUALIFY max(added_rows) OVER week > 0
"""

_RESTATED = """(old.{0} IS NULL) != (new.{0} IS NULL)
    OR abs(new.{0} - old.{0}) > 1e-8 * greatest(1, abs(old.{0}))"""

PUBLISH_STORE_VERSION = f"""
SELECT coalesce(old.date, new.date) AS date, reading_type,
    count(old.value) AS old_rows, count(new.value) AS new_rows,
    count(*) - old_rows AS added_rows, count(*) - new_rows AS removed_rows,
    count(old.value + new.value) FILTER ({_RESTATED.format("value_corrected")}) AS restated_values,
    count(old.value + new.value)
        FILTER ({_RESTATED.format("daily_avg")} OR {_RESTATED.format("rolling_7d")})
        AS restated_trends
FROM ({REPLAY_DAILY_BATCHES}) AS old
FULL JOIN ({REBUILD_FULL_HISTORY}) AS new USING (sensor_id, timestamp, reading_type)
GROUP BY 1, 2
"""

EXPIRE_OLD_READINGS = f"""{WITH_READINGS}
SELECT sensor_id, reading_type, date, if(date < DATE '2025-03-20', 'archive', 'detail') AS tier,
    count(*) AS row_count, count(*) FILTER (anomalous_reading) AS anomalous_rows,
    avg(value_calibrated) AS mean_value,
    min(value_calibrated) AS min_value, max(value_calibrated) AS max_value
FROM clean GROUP BY ALL
"""

# Per-date row statistics for a compacted store. File counts vary between runs.
STORED_DATES = f"""{WITH_READINGS}
SELECT date, count(*) AS stored_rows, count(DISTINCT sensor_id) AS sensors,
    count(DISTINCT delivery_day) AS delivery_days, min(value) AS min_value, max(value) AS max_value
FROM clean GROUP BY date
"""
