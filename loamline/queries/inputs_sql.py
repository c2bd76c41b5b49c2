"""Common table expressions (CTEs) shared by the reference SQL queries.

The SQL targets DuckDB and is deliberately naive, using whole-table windows and full grids, so that
it serves as an independent check of the distributed plans.
"""

# All pipeline steps from ``delivered`` to ``processed``. ``delivered`` has the columns of
# ``readings``, plus ``batch`` (each is transformed independently) and ``feed_no`` (arrival order).
PIPELINE_CTES = r"""
spelt AS (
    SELECT *, regexp_extract(
        timestamp,
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])(\d\d):?([0-5]\d))?$',
        ['wall', 'sign', 'hours', 'minutes']) AS spelling
    FROM delivered
),
parsed AS (
    SELECT spelt.* EXCLUDE (spelling),
        left(source_file, 10) AS delivery_day,
        CASE WHEN isfinite(value) THEN value END AS known_value,
        CASE WHEN isfinite(battery_level) THEN battery_level END AS known_battery,
        coalesce(known_value * multiplier + value_offset, known_value) AS value_calibrated,
        min_value AS range_min,
        max_value AS range_max,
        coalesce(value_calibrated NOT BETWEEN min_value AND max_value, false) AS anomalous_reading,
        try_cast(spelling.wall AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(spelling.sign || spelling.hours AS INTEGER) * 60
                + try_cast(spelling.sign || spelling.minutes AS INTEGER), 0)) AS instant,
        date_trunc('hour', instant) AS hour_utc,
        instant + INTERVAL 330 MINUTE AS timestamp_ist,
        strftime(timestamp_ist, '%Y-%m-%dT%H:%M:%S') || '+0530' AS timestamp_iso,
        CAST(timestamp_ist AS DATE) AS date,
        date_trunc('hour', timestamp_ist) AS hour
    FROM spelt
    LEFT JOIN calibration_rules USING (reading_type)
    LEFT JOIN expected_ranges USING (reading_type)
),
numbered AS (
    SELECT *,
        row_number() OVER copies AS copy_no,
        first_value(source_file) OVER copies AS first_file,
        sensor_id IS NOT NULL AND timestamp IS NOT NULL AND reading_type IS NOT NULL AS has_key
    FROM parsed
    WINDOW copies AS (
        PARTITION BY batch, sensor_id, timestamp, reading_type
        ORDER BY feed_no, source_file, file_row)
),
clean AS (SELECT * FROM numbered WHERE copy_no = 1 AND has_key AND known_value IS NOT NULL),
timed AS (SELECT * FROM clean WHERE instant IS NOT NULL),
pooled AS (
    SELECT *,
        count(*) OVER pool AS type_rows,
        avg(value_calibrated) OVER pool AS type_mean,
        CASE WHEN min(value_calibrated) OVER pool = max(value_calibrated) OVER pool THEN 0
            ELSE stddev_pop(value_calibrated) OVER pool END AS type_sd
    FROM clean
    WINDOW pool AS (PARTITION BY batch, reading_type)
),
scored AS (
    SELECT *,
        CASE WHEN type_sd = 0 OR type_rows < 3 THEN 0
            ELSE (value_calibrated - type_mean) / type_sd END AS zscore,
        CASE WHEN type_sd = 0 THEN value_calibrated
            ELSE least(greatest(value_calibrated, type_mean - 3 * type_sd), type_mean + 3 * type_sd)
            END AS value_corrected
    FROM pooled
),
daily AS (
    SELECT batch, sensor_id, reading_type, date,
        count(*) AS row_count, avg(value_corrected) AS daily_avg
    FROM scored WHERE date IS NOT NULL GROUP BY ALL
),
trends AS (
    SELECT *,
        avg(daily_avg) OVER week AS rolling_7d,
        CAST(count(*) OVER week AS INTEGER) AS days_used,
        min(date) OVER week AS first_date
    FROM daily
    WINDOW week AS (PARTITION BY batch, sensor_id, reading_type ORDER BY date ROWS 6 PRECEDING)
),
neighboured AS (
    SELECT *,
        last_value(known_battery IGNORE NULLS)
            OVER (arrival ROWS UNBOUNDED PRECEDING) AS earlier_battery,
        first_value(known_battery IGNORE NULLS)
            OVER (arrival ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later_battery
    FROM scored
    WINDOW arrival AS (PARTITION BY batch ORDER BY feed_no, source_file, file_row)
),
processed AS (
    SELECT sensor_id, timestamp, reading_type, value,
        coalesce(earlier_battery, later_battery) AS battery_level, source_file,
        value_calibrated, zscore, value_corrected, anomalous_reading,
        timestamp_ist, timestamp_iso, date, hour, daily_avg, rolling_7d, batch, feed_no
    FROM neighboured LEFT JOIN trends USING (batch, sensor_id, reading_type, date)
),
merged AS (
    SELECT * FROM processed
    QUALIFY row_number() OVER (PARTITION BY sensor_id, timestamp, reading_type ORDER BY batch) = 1
)
"""

# The pipeline applied to ``readings`` as a single batch.
WITH_READINGS = f"""
WITH RECURSIVE delivered AS (SELECT *, 1 AS batch, 1 AS feed_no FROM readings), {PIPELINE_CTES}
"""

# The pipeline applied to ``readings`` as batch 1 and ``backfill_readings`` as batch 2.
WITH_LATE_BATCH = f"""
WITH delivered AS (
    SELECT *, 1 AS batch, 1 AS feed_no FROM readings
    UNION ALL BY NAME
    SELECT *, 2 AS batch, 1 AS feed_no FROM backfill_readings
), {PIPELINE_CTES}
"""

# Cleaned rows with a valid timestamp, each with an event time estimated from its file position.
WITH_ESTIMATED_INSTANTS = rf"""{WITH_READINGS},
lags AS (
    SELECT *,
        CASE WHEN regexp_full_match(delivery_day, '\d\d\d\d-\d\d-\d\d')
            THEN try_cast(delivery_day AS DATE) - CAST(instant AS DATE) END AS lag_days,
        CASE WHEN lag_days = 0 THEN instant END AS punctual
    FROM timed
),
estimated AS (
    SELECT *, abs(lag_days) > 30 AS was_reset,
        coalesce(
            last_value(punctual IGNORE NULLS) OVER (in_file ROWS UNBOUNDED PRECEDING),
            first_value(punctual IGNORE NULLS)
                OVER (in_file ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        ) AS estimated_instant
    FROM lags WINDOW in_file AS (PARTITION BY source_file ORDER BY file_row)
)
"""
