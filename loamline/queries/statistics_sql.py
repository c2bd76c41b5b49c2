"""DuckDB SQL for the robust statistics and exact counts."""

from loamline.queries.inputs_sql import WITH_READINGS

ITERATIVE_SIGMA_CLIP = f"""{WITH_READINGS},
passes AS (
    SELECT reading_type, 0 AS rounds, count(*) AS all_rows, count(*) AS kept_rows,
        avg(value_calibrated) AS mean_value, stddev_pop(value_calibrated) AS stddev_value,
        min(value_calibrated) AS min_kept, max(value_calibrated) AS max_kept
    FROM clean GROUP BY reading_type
    UNION ALL
    SELECT reading_type, rounds + 1, all_rows, count(*),
        avg(value_calibrated), stddev_pop(value_calibrated),
        min(value_calibrated), max(value_calibrated)
    FROM passes JOIN clean USING (reading_type)
    WHERE min_kept < max_kept AND value_calibrated BETWEEN min_kept AND max_kept
        AND abs(value_calibrated - mean_value) <= 3 * stddev_value
    GROUP BY reading_type, rounds, all_rows, kept_rows HAVING count(*) < kept_rows
)
SELECT reading_type, rounds, kept_rows, all_rows - kept_rows AS removed_rows,
    mean_value, stddev_value, min_kept, max_kept
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY reading_type)
"""

ROBUST_SERIES_OUTLIERS = f"""{WITH_READINGS},
centred AS (
    SELECT *, median(value_calibrated) OVER series AS series_median, count(*) OVER series AS size
    FROM clean WINDOW series AS (PARTITION BY sensor_id, reading_type)
),
spread AS (
    SELECT *, median(abs(value_calibrated - series_median))
        OVER (PARTITION BY sensor_id, reading_type) AS series_mad
    FROM centred
)
SELECT sensor_id, timestamp, reading_type, value_calibrated, series_median, series_mad,
    0.6745e0 * (value_calibrated - series_median) / series_mad AS robust_z
FROM spread WHERE size >= 3 AND series_mad > 0 AND abs(robust_z) > 3
"""

# The three queries below provide exact baselines for the sketch estimates.
CALIBRATED_VALUES = f"{WITH_READINGS} SELECT reading_type, value_calibrated FROM clean"

ACTIVE_SENSORS = f"""{WITH_READINGS},
reports AS (
    SELECT reading_type, date, sensor_id, count(*) AS sent
    FROM parsed WHERE sensor_id IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT reading_type, date, CAST(sum(sent) AS BIGINT) AS row_count FROM reports GROUP BY ALL
)
SELECT days.*, count(*) FILTER (reports.date = days.date) AS sensors_day,
    count(DISTINCT sensor_id) AS sensors_week
FROM days JOIN reports USING (reading_type)
WHERE reports.date BETWEEN days.date - 6 AND days.date GROUP BY ALL
"""

ROWS_PER_SENSOR = """
SELECT sensor_id, count(*) AS sent FROM readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""
