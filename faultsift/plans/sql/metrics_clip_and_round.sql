-- uses: step_readings
WITH clipped AS (
    SELECT *,
        ends_with(measure, '_rate') OR measure IN (
            'cpu_saturation', 'db_connection_pool', 'iops_utilization', 'memory_utilization'
        ) AS is_share,
        CASE WHEN is_share THEN 1 WHEN measure = 'cpu_utilization' THEN 100 END AS upper_limit,
        CASE WHEN value < 0 THEN 0 WHEN value > upper_limit THEN upper_limit ELSE value END
            AS inside,
        CASE WHEN is_share OR measure = 'retry_count_per_request' THEN 10000
            WHEN measure = 'heap_mb' THEN 10
            WHEN measure
                IN ('active_connections', 'network_errors', 'queue_lag', 'thread_pool_queue')
                THEN 1
            ELSE 100 END AS factor,
        inside::VARCHAR::DECIMAL(33, 18) * factor::DECIMAL(5, 0) AS scaled,
        CASE WHEN scaled - floor(scaled) = 0.5 THEN floor(scaled) + floor(scaled) % 2
            ELSE round(scaled) END::DOUBLE / factor AS rounded
    FROM step_readings
), counted AS (
    SELECT episode_id, elapsed_s, measure, rounded,
        (count(*) FILTER (inside != value) OVER (PARTITION BY episode_id, elapsed_s))::INT
            AS clipped_values
    FROM clipped
)
SELECT * FROM counted PIVOT (max(rounded) FOR measure IN (
    active_connections, cache_hit_rate, cache_miss_rate, cpu_saturation, cpu_utilization,
    db_connection_pool, db_connection_wait, db_p99, disk_read_latency, disk_write_latency,
    error_rate, gc_pause_p99, heap_mb, http_4xx_rate, http_5xx_rate, iops_utilization,
    memory_utilization, network_errors, p50_latency, p95_latency, p99_latency, queue_lag,
    retry_count_per_request, rps, thread_pool_queue, upstream_timeout_rate
))
