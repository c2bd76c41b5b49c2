"""Reference DuckDB SQL for the model inputs and outputs that can be computed exactly."""

from loamline.queries.inputs_sql import PIPELINE_CTES, WITH_READINGS

_WITH_LINEAR_FITS = f"""{WITH_READINGS},
checked AS (
    SELECT DISTINCT check_id, sensor_id, reading_type, raw_value, true_value,
        coalesce(multiplier, 1) AS rule_multiplier, coalesce(value_offset, 0) AS rule_offset
    FROM bench_checks LEFT JOIN calibration_rules USING (reading_type)
    WHERE sensor_id IS NOT NULL AND reading_type IS NOT NULL
        AND isfinite(raw_value) AND isfinite(true_value)
),
lines AS (
    SELECT sensor_id, reading_type, count(*) AS checks, count(DISTINCT raw_value) > 1 AS fitted,
        if(fitted, regr_slope(true_value, raw_value), max(rule_multiplier)) AS multiplier,
        if(fitted, regr_intercept(true_value, raw_value), max(rule_offset)) AS value_offset
    FROM checked GROUP BY sensor_id, reading_type
)
"""

LEARN_CALIBRATION = f"""{_WITH_LINEAR_FITS},
errors AS (
    SELECT lines.*,
        sqrt(avg((raw_value * multiplier + value_offset - true_value) ** 2)) AS rmse,
        sqrt(avg((raw_value * rule_multiplier + rule_offset - true_value) ** 2)) AS rule_rmse
    FROM checked JOIN lines USING (sensor_id, reading_type) GROUP BY ALL
)
SELECT * REPLACE (
    if(rmse < 0.0001, 0, rmse) AS rmse, if(rule_rmse < 0.0001, 0, rule_rmse) AS rule_rmse)
FROM errors
"""

LEARNED_CALIBRATION_IMPACT = f"""{_WITH_LINEAR_FITS},
recalibrated AS (
    SELECT *, coalesce(value * multiplier + value_offset, value_calibrated) AS new_value,
        coalesce(new_value NOT BETWEEN range_min AND range_max, false) AS now_anomalous
    FROM clean LEFT JOIN lines USING (sensor_id, reading_type)
)
SELECT sensor_id, reading_type, count(*) AS row_count,
    avg(new_value - value_calibrated) AS mean_shift,
    count(*) FILTER (anomalous_reading AND NOT now_anomalous) AS anomalies_cleared,
    count(*) FILTER (now_anomalous AND NOT anomalous_reading) AS anomalies_raised
FROM recalibrated GROUP BY sensor_id, reading_type
"""

# Daily means of in-range values, with the mean of the previous seven observed days as a baseline.
VALID_DAILY_AVERAGES = f"""{WITH_READINGS}
SELECT sensor_id, reading_type, date, avg(value_calibrated) AS actual,
    avg(actual) OVER (
        PARTITION BY sensor_id, reading_type ORDER BY date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
FROM timed WHERE value_calibrated BETWEEN range_min AND range_max
GROUP BY sensor_id, reading_type, date
"""

# Every series-day, with the inspectors' fault label where available.
LABELLED_DAYS = f"""{WITH_READINGS},
verdicts AS (
    SELECT sensor_id, reading_type, local_date AS date, bool_or(faulty) AS label
    FROM fault_labels GROUP BY ALL
)
SELECT sensor_id, reading_type, date, row_count, label
FROM daily LEFT JOIN verdicts USING (sensor_id, reading_type, date)
"""

# Rows to impute, with the mean of the series' valid, non-holdout values as a naive baseline.
ROWS_TO_IMPUTE = f"""{WITH_READINGS},
firsts AS (
    SELECT *, known_value IS NOT NULL AND NOT anomalous_reading AS sound,
        sound AND file_row % 20 = 0 AS held_out
    FROM numbered WHERE copy_no = 1 AND has_key AND instant IS NOT NULL AND range_min IS NOT NULL
)
SELECT sensor_id, timestamp, reading_type, held_out, value_calibrated AS actual,
    coalesce(
        avg(value_calibrated) FILTER (sound AND NOT held_out)
            OVER (PARTITION BY sensor_id, reading_type),
        (range_min + range_max) / 2) AS naive_guess
FROM firsts QUALIFY held_out OR known_value IS NULL
"""

# Mean non-anomalous temperature per sensor and local hour of the day.
HOURLY_TEMPERATURES = f"""{WITH_READINGS}
SELECT sensor_id, hour(timestamp_ist) AS hour_of_day, avg(value_calibrated) AS mean
FROM timed WHERE reading_type = 'temperature' AND NOT anomalous_reading GROUP BY ALL
"""

# Rows checked for unit errors. ``evidence`` labels those whose daily quartiles are conclusive.
UNIT_EVIDENCE = f"""
WITH delivered AS (
    SELECT *, 'readings' AS batch, 1 AS feed_no FROM readings
    UNION ALL BY NAME
    SELECT *, 'retrofit_readings' AS batch, 1 AS feed_no FROM retrofit_readings
), {PIPELINE_CTES},
judged AS (
    SELECT *, if(reading_type = 'temperature', 45, 1) AS highest, value > highest AS raised
    FROM clean WHERE reading_type IN ('temperature', 'soil_moisture')
),
days AS (
    SELECT batch, sensor_id, reading_type, date,
        quantile_cont(value, 0.75) <= min(highest) AS low_day,
        quantile_cont(value, 0.25) > min(highest) AS high_day,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS swing
    FROM judged WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) >= 16
),
spreads AS (
    SELECT *, swing / nullif(median(swing) FILTER (low_day)
        OVER (PARTITION BY batch, sensor_id, reading_type), 0) AS spread
    FROM days
)
SELECT batch AS origin, sensor_id, timestamp, reading_type, value,
    CASE WHEN low_day AND NOT raised THEN 'ordinary'
        WHEN low_day AND NOT lag(raised) OVER series AND NOT lead(raised) OVER series THEN 'spike'
        WHEN high_day AND raised AND reading_type = 'soil_moisture' THEN 'percent'
        WHEN high_day AND raised AND spread BETWEEN 1.6 AND 2 THEN 'fahrenheit'
        WHEN high_day AND raised AND spread < 1.15 THEN 'offset' END AS evidence
FROM judged LEFT JOIN spreads USING (batch, sensor_id, reading_type, date)
WINDOW series AS (PARTITION BY batch, sensor_id, reading_type, instant IS NULL
    ORDER BY instant, source_file, file_row)
"""
