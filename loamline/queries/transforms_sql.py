"""DuckDB SQL equivalents of the transform and its steps."""

from loamline.queries.inputs_sql import WITH_READINGS

TRANSFORM_READINGS = f"{WITH_READINGS} SELECT * EXCLUDE (batch, feed_no) FROM processed"

UNION_MIXED_STORAGE = r"""
WITH stacked AS (
    SELECT 'readings' AS origin, *, false AS was_text FROM readings
    UNION ALL BY NAME
    SELECT 'logger_readings' AS origin, source_file, file_row, sensor_id, reading_type,
        replace(strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS timestamp,
        CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(trim(value) AS DOUBLE) END AS value,
        CAST(battery_level AS DOUBLE) AS battery_level,
        value IS NOT NULL AS was_text
    FROM logger_readings
)
SELECT origin, source_file, file_row, sensor_id, timestamp, reading_type,
    CASE WHEN isfinite(value) THEN value END AS value,
    CASE WHEN isfinite(battery_level) THEN battery_level END AS battery_level,
    was_text AND NOT coalesce(isfinite(value), false) AS bad_value_text
FROM stacked
"""

DEDUP_KEEP_FIRST = """
SELECT sensor_id, timestamp, reading_type, value, battery_level, source_file, file_row,
    count(*) OVER same_key AS copies
FROM readings
WINDOW same_key AS (PARTITION BY sensor_id, timestamp, reading_type)
QUALIFY row_number() OVER (same_key ORDER BY source_file, file_row) = 1
"""

DROP_INCOMPLETE = f"""{WITH_READINGS}
SELECT sensor_id, timestamp, reading_type, value, battery_level, source_file, file_row FROM clean
"""

DEDUP_BY_INSTANT = f"""{WITH_READINGS}
SELECT sensor_id, reading_type, instant, timestamp, value, source_file, file_row,
    count(*) OVER same_moment AS spellings
FROM timed
WINDOW same_moment AS (PARTITION BY sensor_id, reading_type, instant)
QUALIFY row_number() OVER (same_moment ORDER BY source_file, file_row) = 1
"""

QUARANTINE_DROPPED_ROWS = f"""{WITH_READINGS}
SELECT source_file, file_row, sensor_id, timestamp, reading_type, value, battery_level,
    CASE WHEN copy_no > 1 THEN 'duplicate'
        WHEN sensor_id IS NULL THEN 'no_sensor_id'
        WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN reading_type IS NULL THEN 'no_reading_type'
        WHEN known_value IS NULL THEN 'no_value' END AS reason
FROM numbered WHERE reason IS NOT NULL
"""

FILL_BATTERY = f"""{WITH_READINGS}
SELECT source_file, file_row, sensor_id, coalesce(earlier_battery, later_battery) AS battery_level,
    CASE WHEN known_battery IS NOT NULL THEN 'none'
        WHEN earlier_battery IS NOT NULL THEN 'forward'
        WHEN later_battery IS NOT NULL THEN 'backward'
        ELSE 'unfilled' END AS fill
FROM neighboured
"""

FILL_BATTERY_BY_SENSOR = f"""{WITH_READINGS},
reports AS (
    SELECT *, CASE WHEN known_battery IS NOT NULL
        THEN struct_pack(level := known_battery, given_at := instant) END AS report
    FROM timed
),
nearest AS (
    SELECT *, coalesce(
        last_value(report IGNORE NULLS) OVER (in_time ROWS UNBOUNDED PRECEDING),
        first_value(report IGNORE NULLS)
            OVER (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS giver
    FROM reports
    WINDOW in_time AS (PARTITION BY sensor_id ORDER BY instant, source_file, file_row)
)
SELECT source_file, file_row, sensor_id, instant,
    giver.level AS battery_level, giver.given_at AS level_at
FROM nearest
"""

CALIBRATE_AND_FLAG = f"""{WITH_READINGS}
SELECT source_file, file_row, reading_type, value, value_calibrated, anomalous_reading FROM parsed
"""

TYPE_MOMENTS = f"""{WITH_READINGS}
SELECT reading_type, count(*) AS row_count,
    max(type_mean) AS mean_value, max(type_sd) AS stddev_value,
    mean_value - 3 * stddev_value AS lower_bound, mean_value + 3 * stddev_value AS upper_bound,
    count(*) FILTER (zscore < -3) AS outliers_below, count(*) FILTER (zscore > 3) AS outliers_above
FROM scored GROUP BY reading_type
"""

SCORE_AND_CLIP_OUTLIERS = f"""{WITH_READINGS}
SELECT sensor_id, timestamp, reading_type, value_calibrated, zscore,
    abs(zscore) > 3 AS is_outlier, value_corrected
FROM scored
"""

LOCAL_TIME_FIELDS = f"""{WITH_READINGS}
SELECT source_file, file_row, timestamp, instant, timestamp_ist, timestamp_iso, date, hour
FROM parsed
"""

DAILY_AVERAGE = f"{WITH_READINGS} SELECT * EXCLUDE (batch) FROM daily"

ROLLING_7D = f"{WITH_READINGS} SELECT * EXCLUDE (batch, row_count) FROM trends"

ROLLING_CALENDAR_WEEK = f"""{WITH_READINGS},
calendar AS (
    SELECT sensor_id, reading_type,
        CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM daily GROUP BY sensor_id, reading_type
)
SELECT sensor_id, reading_type, date, daily_avg,
    CAST(count(daily_avg) OVER week AS INTEGER) AS days_used, avg(daily_avg) OVER week AS week_avg
FROM calendar LEFT JOIN daily USING (sensor_id, reading_type, date)
WINDOW week AS (PARTITION BY sensor_id, reading_type ORDER BY date ROWS 6 PRECEDING)
"""
