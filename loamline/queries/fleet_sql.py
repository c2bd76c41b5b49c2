"""Reference DuckDB SQL for the coverage, fault and summary queries."""

from loamline.queries.inputs_sql import WITH_ESTIMATED_INSTANTS, WITH_READINGS

_WITH_GRID = f"""{WITH_READINGS},
hours AS (
    SELECT sensor_id, reading_type, hour_utc, count(*) AS hour_rows, avg(value_calibrated) AS mean
    FROM timed GROUP BY ALL
),
span AS (
    SELECT sensor_id, reading_type,
        unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM hours GROUP BY sensor_id, reading_type
),
grid AS (
    SELECT *,
        max(hours.hour_utc) OVER up_to AS hour_before,
        min(hours.hour_utc) OVER from_here AS hour_after,
        last_value(mean IGNORE NULLS) OVER up_to AS mean_before,
        first_value(mean IGNORE NULLS) OVER from_here AS mean_after
    FROM span LEFT JOIN hours USING (sensor_id, reading_type, hour_utc)
    WINDOW up_to AS (
            PARTITION BY sensor_id, reading_type ORDER BY hour_utc ROWS UNBOUNDED PRECEDING),
        from_here AS (
            PARTITION BY sensor_id, reading_type ORDER BY hour_utc
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
"""

HOURLY_COVERAGE = f"""{_WITH_GRID}
SELECT sensor_id, reading_type, hour_utc, coalesce(hour_rows, 0) AS row_count,
    row_count > 0 AS covered
FROM grid
"""

OUTAGE_INTERVALS = f"""{_WITH_GRID}
SELECT sensor_id, reading_type, min(hour_utc) AS first_missing_hour,
    max(hour_utc) AS last_missing_hour, count(*) AS missing_hours
FROM grid WHERE hour_rows IS NULL GROUP BY sensor_id, reading_type, hour_before
"""

REPORTING_CADENCE = f"""{WITH_ESTIMATED_INSTANTS},
hours AS (
    SELECT DISTINCT sensor_id, reading_type, date_trunc('hour', taken_at) AS hour_utc
    FROM (SELECT *, if(was_reset, estimated_instant, instant) AS taken_at FROM estimated)
    WHERE taken_at IS NOT NULL
),
steps AS (
    SELECT *, date_diff('hour', lag(hour_utc) OVER series, hour_utc) AS step
    FROM hours WINDOW series AS (PARTITION BY sensor_id, reading_type ORDER BY hour_utc)
),
habits AS (
    SELECT sensor_id, reading_type, quantile_disc(step, 0.5) AS usual_step_hours,
        count(*) AS covered_hours
    FROM steps GROUP BY ALL
)
SELECT habits.*, CAST(sum(greatest(step // usual_step_hours - 1, 0)) AS BIGINT) AS missed_reports,
    max(step) AS longest_step_hours
FROM steps JOIN habits USING (sensor_id, reading_type) WHERE step IS NOT NULL GROUP BY ALL
"""

FLEET_HOURLY_AVAILABILITY = f"""{_WITH_GRID}
SELECT reading_type, hour_utc, count(*) AS expected_sensors, count(hour_rows) AS reporting_sensors,
    reporting_sensors / expected_sensors AS availability
FROM grid GROUP BY reading_type, hour_utc
"""

HOURLY_GAP_FILL = f"""{_WITH_GRID}
SELECT sensor_id, reading_type, hour_utc,
    coalesce(mean, mean_before + (mean_after - mean_before)
        * date_diff('hour', hour_before, hour_utc) / date_diff('hour', hour_before, hour_after))
        AS hourly_value,
    greatest(date_diff('hour', hour_before, hour_after) - 1, 0) AS gap_hours
FROM grid
"""

SILENT_SERIES = f"""{WITH_READINGS},
series AS (
    SELECT sensor_id, reading_type, max(instant) AS last_seen,
        last(known_battery ORDER BY instant, source_file, file_row)
            FILTER (known_battery IS NOT NULL) AS last_battery,
        epoch_us((SELECT max(instant) FROM timed)) - epoch_us(max(instant)) AS silence
    FROM timed GROUP BY sensor_id, reading_type
)
SELECT sensor_id, reading_type, last_seen, silence // 3600000000 AS silent_hours,
    bool_and(silence > 86400000000) OVER (PARTITION BY sensor_id) AS whole_sensor, last_battery
FROM series QUALIFY silence > 86400000000
"""

HOURLY_SENSOR_CONDITIONS = f"""{WITH_READINGS},
marked AS (SELECT *, CASE WHEN NOT anomalous_reading THEN value_calibrated END AS sound FROM timed)
SELECT sensor_id, hour,
    avg(sound) FILTER (reading_type = 'temperature') AS temperature,
    avg(sound) FILTER (reading_type = 'humidity') AS humidity,
    avg(sound) FILTER (reading_type = 'soil_moisture') AS soil_moisture,
    avg(sound) FILTER (reading_type = 'light_intensity') AS light_intensity,
    avg(sound) FILTER (reading_type = 'battery_level') AS battery_level,
    count(*) AS row_count, count(*) FILTER (anomalous_reading) AS anomalous_rows
FROM marked GROUP BY sensor_id, hour
"""

ANOMALY_EPISODES = f"""{WITH_READINGS},
marked AS (
    SELECT *, count(*) FILTER (NOT anomalous_reading) OVER (
        PARTITION BY sensor_id, reading_type ORDER BY instant, source_file, file_row
    ) AS sound_so_far
    FROM timed
)
SELECT sensor_id, reading_type,
    row_number() OVER (PARTITION BY sensor_id, reading_type ORDER BY sound_so_far) AS episode_no,
    min(instant) AS started_at, max(instant) AS ended_at, count(*) AS row_count,
    min(value_calibrated) AS min_calibrated, max(value_calibrated) AS max_calibrated
FROM marked WHERE anomalous_reading GROUP BY sensor_id, reading_type, sound_so_far
"""

MOST_ANOMALOUS_SENSORS = f"""{WITH_READINGS},
shares AS (
    SELECT date, reading_type, sensor_id, count(*) AS row_count,
        count(*) FILTER (anomalous_reading) AS anomalous_rows,
        anomalous_rows / row_count AS anomalous_share
    FROM timed GROUP BY date, reading_type, sensor_id
)
SELECT date, reading_type,
    CAST(row_number() OVER (
        PARTITION BY date, reading_type
        ORDER BY anomalous_share DESC, anomalous_rows DESC, sensor_id) AS INTEGER) AS place,
    sensor_id, row_count, anomalous_rows, anomalous_share
FROM shares WHERE anomalous_rows > 0 QUALIFY place <= 10
"""

STUCK_VALUE_RUNS = f"""{WITH_READINGS},
marked AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY sensor_id, reading_type ORDER BY instant, source_file, file_row)
        - row_number() OVER (
            PARTITION BY sensor_id, reading_type, value ORDER BY instant, source_file, file_row)
            AS others_so_far
    FROM timed
)
SELECT sensor_id, reading_type, min(instant) AS started_at, max(instant) AS ended_at,
    count(*) AS row_count, value
FROM marked GROUP BY sensor_id, reading_type, value, others_so_far
HAVING row_count >= 6 AND ended_at >= started_at + INTERVAL 18 HOUR
"""

BATTERY_DISCHARGE_CYCLES = f"""{WITH_READINGS},
levels AS (
    SELECT sensor_id, instant, min(known_battery) AS level
    FROM timed WHERE known_battery BETWEEN 0 AND 100 GROUP BY ALL
),
rises AS (
    SELECT *, level - lag(level) OVER (PARTITION BY sensor_id ORDER BY instant) AS rise FROM levels
),
cycles AS (
    SELECT *,
        1 + count(*) FILTER (rise > 20) OVER (PARTITION BY sensor_id ORDER BY instant) AS cycle_no
    FROM rises
)
SELECT sensor_id, cycle_no, min(instant) AS started_at, max(instant) AS ended_at,
    arg_min(level, instant) AS start_level, arg_max(level, instant) AS end_level,
    count(*) AS reports,
    (start_level - end_level) * 86400000000 / nullif(epoch_us(ended_at) - epoch_us(started_at), 0)
        AS drain_per_day
FROM cycles GROUP BY sensor_id, cycle_no
"""

FLEET_PERIOD_SUMMARY = f"""{WITH_READINGS},
periods AS (
    SELECT *, 'day' AS grain, date AS period_start FROM daily
    UNION ALL SELECT *, 'week', CAST(date_trunc('week', date) AS DATE) FROM daily
    UNION ALL SELECT *, 'all', NULL FROM daily
)
SELECT reading_type, grain, period_start, count(DISTINCT sensor_id) AS sensors,
    count(*) AS sensor_days, avg(daily_avg) AS mean_daily_avg,
    min(daily_avg) AS min_daily_avg, max(daily_avg) AS max_daily_avg
FROM periods GROUP BY ALL
"""

CROP_WEATHER_INDICES = f"""{WITH_READINGS},
humidity AS (
    SELECT sensor_id, instant, value_calibrated AS relative FROM timed
    WHERE reading_type = 'humidity' AND NOT anomalous_reading
    QUALIFY row_number()
        OVER (PARTITION BY sensor_id, instant ORDER BY source_file DESC, file_row DESC) = 1
),
paired AS (
    SELECT air.sensor_id, date, value_calibrated AS celsius,
        CASE WHEN air.instant <= humidity.instant + INTERVAL 2 HOUR
            THEN 0.6108 * exp(17.27 * celsius / (celsius + 237.3)) * (1 - relative / 100)
        END AS deficit
    FROM (FROM timed WHERE reading_type = 'temperature' AND NOT anomalous_reading) AS air
    ASOF LEFT JOIN humidity
        ON air.sensor_id = humidity.sensor_id AND air.instant >= humidity.instant
)
SELECT sensor_id, date, min(celsius) AS min_temperature, max(celsius) AS max_temperature,
    greatest((min_temperature + max_temperature) / 2 - 10, 0) AS degree_days,
    sum(degree_days) OVER (PARTITION BY sensor_id ORDER BY date) AS degree_days_total,
    count(deficit) AS paired_rows, avg(deficit) AS mean_deficit, max(deficit) AS max_deficit
FROM paired GROUP BY sensor_id, date
"""
