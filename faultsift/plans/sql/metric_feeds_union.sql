-- uses: clean_steps
SELECT 'full' AS feed, episode_id, failure_mode, service, elapsed_s, event_time,
    p50_latency AS p50_latency_ms, p99_latency AS p99_latency_ms, heap_mb,
    gc_pause_p99 AS gc_pause_ms, error_rate, cache_miss_rate, db_p99 AS db_p99_ms,
    cpu_utilization AS cpu_pct, circuit_breaker_state
FROM clean_steps
UNION ALL
SELECT 'compact', episode_id, failure_mode, service, elapsed_s,
    CASE WHEN timestamp - 999::HUGEINT * elapsed_s BETWEEN 0 AND 9999999999
        THEN make_timestamp((timestamp - 999::BIGINT * elapsed_s) * 1000000) END,
    CASE WHEN isfinite(COLUMNS('_(ms|mb|rate|pct)$')) THEN COLUMNS('_(ms|mb|rate|pct)$') END,
    NULL
FROM compact_metrics
