-- uses: clean_steps
WITH loads AS (
    SELECT episode_id, db_p99, least(greatest(rps * cache_miss_rate / 250, 0), 0.98) AS used,
        20 / (1 - used) AS expected
    FROM clean_steps
    WHERE rps IS NOT NULL AND cache_miss_rate IS NOT NULL AND db_p99 IS NOT NULL
)
SELECT episode_id, count(*) AS step_count, avg(used) AS mean_load,
    avg(expected) AS mean_expected_ms, avg(db_p99 - expected) AS mean_residual_ms,
    max(db_p99 - expected) AS max_residual_ms, count(*) FILTER (used = 0.98) AS saturated_steps
FROM loads
GROUP BY episode_id
