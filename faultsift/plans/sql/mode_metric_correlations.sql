-- uses: step_readings
SELECT x.failure_mode, measure_x, measure_y, count(x.value + y.value) AS pair_count,
    nullif(corr(x.value, y.value), 'NaN'::DOUBLE) AS correlation
FROM (
    VALUES
        ('heap_mb', 'p99_latency'), ('gc_pause_p99', 'p99_latency'), ('cache_miss_rate', 'db_p99')
) pairs (measure_x, measure_y)
JOIN step_readings x ON x.measure = measure_x
JOIN step_readings y
    ON y.measure = measure_y AND y.episode_id = x.episode_id AND y.elapsed_s = x.elapsed_s
GROUP BY ALL
