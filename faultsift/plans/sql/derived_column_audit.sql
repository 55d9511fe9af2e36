-- uses: clean_steps
SELECT * FROM (
    SELECT episode_id, elapsed_s, 'cache_hit_rate' AS column_name, cache_hit_rate AS stored_value,
        1 - cache_miss_rate AS derived_value
    FROM clean_steps
    UNION ALL
    SELECT episode_id, elapsed_s, 'cpu_saturation', cpu_saturation, cpu_utilization / 100
    FROM clean_steps
)
WHERE abs(stored_value - derived_value) > 0.000125
