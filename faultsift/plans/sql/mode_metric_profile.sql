-- uses: step_readings
SELECT failure_mode, measure, count(value) AS value_count, avg(value) AS mean_value,
    stddev_pop(value) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM step_readings
GROUP BY ALL
