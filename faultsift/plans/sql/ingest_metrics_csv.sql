-- uses: landed_csv
SELECT line_seq, fields[1] AS episode_id, fields[2] AS failure_mode, fields[3] AS service,
    fields[4] AS source, numbers[5] AS elapsed_s, numbers[6] AS timestamp,
    numbers[7] AS active_connections, numbers[8] AS cache_hit_rate, numbers[9] AS cache_miss_rate,
    fields[10] AS circuit_breaker_state, numbers[11] AS cpu_saturation,
    numbers[12] AS cpu_utilization, numbers[13] AS db_connection_pool,
    numbers[14] AS db_connection_wait, numbers[15] AS db_p99, numbers[16] AS disk_read_latency,
    numbers[17] AS disk_write_latency, numbers[18] AS error_rate, numbers[19] AS gc_pause_p99,
    numbers[20] AS heap_mb, numbers[21] AS http_4xx_rate, numbers[22] AS http_5xx_rate,
    numbers[23] AS iops_utilization, numbers[24] AS memory_utilization,
    numbers[25] AS network_errors, numbers[26] AS p50_latency, numbers[27] AS p95_latency,
    numbers[28] AS p99_latency, numbers[29] AS queue_lag, numbers[30] AS retry_count_per_request,
    numbers[31] AS rps, numbers[32] AS thread_pool_queue, numbers[33] AS upstream_timeout_rate
FROM landed_csv
WHERE feed = 'metrics' AND fields IS NOT NULL
