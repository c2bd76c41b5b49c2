"""DuckDB SQL for the expected output of each streaming job after it processes the full feed."""

from loamline.queries.inputs_sql import PIPELINE_CTES, WITH_READINGS
from loamline.queries.transforms_sql import DROP_INCOMPLETE

STREAM_CHECKPOINTED_RUN = f"""
WITH delivered AS (
    SELECT *, CASE WHEN source_file < '2025-03-20' THEN 1 ELSE 2 END AS batch, 1 AS feed_no
    FROM readings
), {PIPELINE_CTES}
SELECT * EXCLUDE (batch, feed_no), batch AS run_no FROM merged
"""

STREAM_DEDUP = DROP_INCOMPLETE

STREAM_FILL_BATTERY = f"""{WITH_READINGS},
carried AS (
    SELECT *, last_value(known_battery IGNORE NULLS)
        OVER (PARTITION BY sensor_id ORDER BY source_file, file_row) AS level
    FROM parsed WHERE sensor_id IS NOT NULL
)
SELECT source_file, file_row, sensor_id, level AS battery_level,
    known_battery IS NULL AND level IS NOT NULL AS filled
FROM carried
"""

STREAM_ANOMALY_ALERTS = f"""{WITH_READINGS}
SELECT source_file, file_row, sensor_id, timestamp, reading_type, value_calibrated,
    CASE WHEN value_calibrated < range_min THEN 'low' ELSE 'high' END AS side,
    CASE WHEN value_calibrated < range_min THEN range_min ELSE range_max END AS bound
FROM parsed WHERE anomalous_reading
"""

STREAM_RUNNING_OUTLIERS = f"""{WITH_READINGS}
SELECT source_file, file_row, sensor_id, reading_type, value_calibrated,
    count(*) OVER history AS history_rows,
    CASE WHEN min(value_calibrated) OVER history < max(value_calibrated) OVER history
        THEN (value_calibrated - avg(value_calibrated) OVER history)
            / stddev_pop(value_calibrated) OVER history END AS zscore
FROM parsed WHERE reading_type IS NOT NULL AND known_value IS NOT NULL
WINDOW history AS (PARTITION BY reading_type ORDER BY delivery_day)
QUALIFY abs(zscore) > 3
"""

STREAM_HOURLY_QUALITY = f"""{WITH_READINGS}
SELECT hour_utc, reading_type, count(*) AS total, count(*) - count(known_value) AS missing_values,
    count(*) - count(known_battery) AS missing_battery,
    count(*) FILTER (anomalous_reading) AS anomalous_rows
FROM parsed GROUP BY hour_utc, reading_type
"""

STREAM_LATEST_READINGS = f"""{WITH_READINGS}
SELECT sensor_id, reading_type, instant, value, value_calibrated, anomalous_reading,
    known_battery AS battery_level, source_file
FROM parsed
WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL
    AND instant IS NOT NULL AND known_value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, reading_type ORDER BY instant DESC, source_file, file_row) = 1
"""

STREAM_DAILY_TRENDS = f"""{WITH_READINGS}
SELECT sensor_id, reading_type, date, count(*) AS row_count, avg(value_calibrated) AS daily_avg,
    avg(daily_avg) OVER (PARTITION BY sensor_id, reading_type ORDER BY date ROWS 6 PRECEDING)
        AS rolling_7d
FROM timed GROUP BY sensor_id, reading_type, date
"""

STREAM_REPORTING_SESSIONS = f"""{WITH_READINGS},
moments AS (
    SELECT sensor_id, instant, count(*) AS reports,
        instant > lag(instant) OVER (PARTITION BY sensor_id ORDER BY instant) + INTERVAL 2 HOUR
            AS after_silence
    FROM parsed WHERE sensor_id IS NOT NULL AND instant IS NOT NULL GROUP BY sensor_id, instant
),
sessions AS (
    SELECT *,
        count(*) FILTER (after_silence) OVER (PARTITION BY sensor_id ORDER BY instant) AS session_no
    FROM moments
)
SELECT sensor_id, min(instant) AS started_at, max(instant) AS ended_at,
    CAST(sum(reports) AS BIGINT) AS row_count
FROM sessions GROUP BY sensor_id, session_no
"""
