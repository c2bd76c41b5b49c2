"""DuckDB SQL equivalents of the data quality and lineage queries."""

from loamline.queries.inputs_sql import (
    WITH_ESTIMATED_INSTANTS,
    WITH_LATE_BATCH,
    WITH_READINGS,
)

QUALITY_REPORT = f"""{WITH_READINGS},
lines AS (
    SELECT 'type_checks' AS section, 0 AS invalid_value_type, 0 AS invalid_timestamp_storage_type,
        count(*) - count(instant) AS unparsable_timestamp_rows
    FROM clean HAVING count(*) > 0
    UNION ALL BY NAME
    SELECT 'range_checks' AS section, reading_type, min(value) AS min_value, max(value) AS max_value
    FROM clean GROUP BY reading_type
    UNION ALL BY NAME
    SELECT 'missing' AS section, reading_type, count(*) AS total,
        count(*) - count(known_value) AS missing_values
    FROM clean GROUP BY reading_type
    UNION ALL BY NAME
    SELECT 'gaps' AS section, sensor_id, reading_type,
        date_diff('hour', min(hour_utc), max(hour_utc)) + 1 AS expected_hours,
        count(DISTINCT hour_utc) AS actual_hours, expected_hours - actual_hours AS missing_hours
    FROM timed GROUP BY sensor_id, reading_type
    UNION ALL BY NAME
    SELECT 'profile' AS section, reading_type, count(*) AS total,
        count(*) - count(known_value) AS null_values
    FROM clean GROUP BY reading_type
)
SELECT section, sensor_id, reading_type, metric, metric_value
FROM (
    UNPIVOT lines ON CAST(COLUMNS(* EXCLUDE (section, sensor_id, reading_type)) AS DOUBLE)
    INTO NAME metric VALUE metric_value
)
"""

QUALITY_TYPE_CHECKS = f"""{WITH_LATE_BATCH}
SELECT 'readings' AS origin, count(*) AS total,
    count(*) FILTER (typeof(value) = 'VARCHAR') AS invalid_value_type,
    count(*) FILTER (typeof(timestamp) <> 'VARCHAR') AS invalid_timestamp_storage_type,
    count(*) - count(instant) AS unparsable_timestamp_rows
FROM parsed WHERE batch = 1
UNION ALL
SELECT 'backfill_readings', count(*), count(*) FILTER (typeof(value) = 'VARCHAR'),
    count(*) FILTER (typeof(timestamp) <> 'VARCHAR'), count(*) - count(instant)
FROM parsed WHERE batch = 2
UNION ALL
SELECT 'logger_readings', count(*), count(*) FILTER (typeof(value) = 'VARCHAR'),
    count(*) FILTER (typeof(timestamp) <> 'TIMESTAMP'), count(*) - count(timestamp)
FROM logger_readings
"""

RAW_VALUE_PROFILE = f"""{WITH_READINGS}
SELECT reading_type, count(*) AS total, count(*) - count(known_value) AS missing_values,
    min(known_value) AS min_value, max(known_value) AS max_value
FROM parsed GROUP BY reading_type
"""

QUALITY_GAPS = f"""{WITH_READINGS},
seen AS (
    SELECT DISTINCT sensor_id, reading_type, hour_utc, true AS has_row
    FROM parsed WHERE instant IS NOT NULL
),
grid AS (
    SELECT sensor_id, reading_type,
        unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM seen GROUP BY sensor_id, reading_type
)
SELECT sensor_id, reading_type, count(*) AS expected_hours,
    count(*) FILTER (has_row) AS actual_hours, expected_hours - actual_hours AS missing_hours
FROM grid LEFT JOIN seen USING (sensor_id, reading_type, hour_utc)
GROUP BY sensor_id, reading_type
"""

QUALITY_RATES = f"""{WITH_READINGS},
marked AS (SELECT *, copy_no = 1 AND has_key AND known_value IS NOT NULL AS is_clean FROM numbered)
SELECT reading_type, count(*) AS raw_rows,
    100 * avg(CAST(known_value IS NULL AS INTEGER)) AS pct_missing,
    count(*) FILTER (is_clean) AS clean_rows,
    100 * avg(CAST(anomalous_reading AS INTEGER)) FILTER (is_clean) AS pct_anomalous
FROM marked GROUP BY reading_type
"""

RANGE_VIOLATIONS = f"""{WITH_READINGS}
SELECT reading_type, count(value_calibrated) AS row_count,
    count(*) FILTER (value_calibrated < min_value) AS below_min,
    count(*) FILTER (value_calibrated > max_value) AS above_max,
    count(DISTINCT sensor_id) FILTER (anomalous_reading) AS sensors_affected
FROM expected_ranges LEFT JOIN clean USING (reading_type) GROUP BY reading_type
"""

SENSOR_HEALTH_SCORECARD = f"""{WITH_READINGS},
raw AS (
    SELECT sensor_id, count(*) AS raw_rows, count(*) - count(known_value) AS missing_values,
        count(*) - count(known_battery) AS missing_battery
    FROM parsed WHERE sensor_id IS NOT NULL GROUP BY sensor_id
),
series AS (
    SELECT sensor_id, count(*) AS clean_rows, count(*) - count(instant) AS undated_rows,
        count(*) FILTER (anomalous_reading) AS anomalous_rows,
        count(*) FILTER (abs(zscore) > 3) AS outlier_rows,
        date_diff('hour', min(hour_utc), max(hour_utc)) + 1 - count(DISTINCT hour_utc)
            AS missing_hours,
        max(instant) AS last_seen
    FROM scored GROUP BY sensor_id, reading_type
)
SELECT raw.*,
    CAST(coalesce(sum(clean_rows), 0) AS BIGINT) AS clean_rows,
    CAST(coalesce(sum(undated_rows), 0) AS BIGINT) AS undated_rows,
    CAST(coalesce(sum(anomalous_rows), 0) AS BIGINT) AS anomalous_rows,
    CAST(coalesce(sum(outlier_rows), 0) AS BIGINT) AS outlier_rows,
    CAST(coalesce(sum(missing_hours), 0) AS BIGINT) AS missing_hours,
    max(last_seen) AS last_seen
FROM raw LEFT JOIN series USING (sensor_id) GROUP BY ALL
"""

BATCH_MOMENT_DRIFT = f"""{WITH_READINGS},
by_day AS (
    SELECT *, avg(value_calibrated) OVER same_day AS day_mean,
        CASE WHEN min(value_calibrated) OVER same_day = max(value_calibrated) OVER same_day THEN 0
            ELSE stddev_pop(value_calibrated) OVER same_day END AS day_sd
    FROM scored WINDOW same_day AS (PARTITION BY delivery_day, reading_type)
),
judged AS (
    SELECT *, day_sd > 0 AND abs(value_calibrated - day_mean) > 3 * day_sd AS in_day,
        abs(zscore) > 3 AS in_history
    FROM by_day
)
SELECT delivery_day, reading_type, count(*) AS row_count,
    max(day_mean) AS mean_value, max(day_sd) AS stddev_value,
    count(*) FILTER (in_day) AS outliers_in_day,
    count(*) FILTER (in_history) AS outliers_in_history,
    count(*) FILTER (in_day <> in_history) AS verdicts_differ
FROM judged GROUP BY delivery_day, reading_type
"""

FILE_NULL_STATS = """
SELECT source_file, count(*) AS total, count(*) - count(value) AS null_values,
    count(*) - count(battery_level) AS null_battery
FROM readings GROUP BY source_file
"""

RECONCILE_FILE_ROWS = f"""{WITH_READINGS},
marked AS (SELECT *, copy_no = 1 AND has_key AND known_value IS NOT NULL AS is_clean FROM numbered)
SELECT source_file, count(*) AS raw_rows,
    count(*) FILTER (copy_no > 1 AND first_file = source_file) AS repeats_same_file,
    count(*) FILTER (copy_no > 1 AND first_file <> source_file) AS repeats_earlier_file,
    count(*) FILTER (copy_no = 1 AND NOT is_clean) AS incomplete_rows,
    count(*) FILTER (is_clean) AS clean_rows,
    count(*) FILTER (is_clean AND date IS NULL) AS undated_rows,
    count(DISTINCT date) FILTER (is_clean) AS dates_fed
FROM marked GROUP BY source_file
"""

DUPLICATE_CONFLICTS = f"""{WITH_READINGS}
SELECT sensor_id, timestamp, reading_type, count(*) AS copies,
    count(DISTINCT source_file) AS files, count(DISTINCT known_value) AS distinct_values,
    min(known_value) AS min_value, max(known_value) AS max_value,
    max(known_value) FILTER (copy_no = 1) AS first_value, first_value IS NULL AS value_lost
FROM numbered WHERE has_key
GROUP BY sensor_id, timestamp, reading_type
HAVING distinct_values + CAST(bool_or(known_value IS NULL) AS INTEGER) > 1
"""

LATE_ARRIVAL_PROFILE = rf"""{WITH_READINGS},
lags AS (
    SELECT CASE WHEN regexp_full_match(delivery_day, '\d\d\d\d-\d\d-\d\d')
            THEN CAST(try_cast(delivery_day AS DATE) - CAST(instant AS DATE) AS INTEGER)
            END AS lag_days,
        count(*) AS row_count, count(DISTINCT sensor_id) AS sensors
    FROM timed GROUP BY lag_days
)
SELECT *,
    (SELECT sum(row_count) FROM lags AS sooner WHERE sooner.lag_days <= lags.lag_days)
        / (SELECT sum(row_count) FROM lags WHERE lag_days IS NOT NULL) AS cumulative_share
FROM lags
"""

RESTAMP_RESET_CLOCKS = f"""{WITH_ESTIMATED_INSTANTS}
SELECT source_file, file_row, sensor_id, timestamp, reading_type, estimated_instant
FROM estimated WHERE was_reset
"""

OVERLAPPING_FILE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT one.source_file AS here, other.source_file AS there
    FROM readings AS one JOIN readings AS other USING (sensor_id, timestamp, reading_type)
),
files AS (SELECT source_file, count(*) AS file_rows FROM readings GROUP BY source_file),
reachable AS (
    SELECT source_file, source_file AS reached FROM files
    UNION
    SELECT source_file, there FROM reachable JOIN links ON reached = here
),
grouped AS (SELECT source_file, min(reached) AS group_file FROM reachable GROUP BY source_file)
SELECT source_file, group_file, count(*) OVER same_group AS group_files,
    CAST(sum(file_rows) OVER same_group AS BIGINT) AS group_rows
FROM grouped JOIN files USING (source_file) WINDOW same_group AS (PARTITION BY group_file)
"""
