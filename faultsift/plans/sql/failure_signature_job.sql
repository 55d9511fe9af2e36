WITH readings AS (
    SELECT failure_mode,
        CASE WHEN isfinite(COLUMNS('_(ms|mb|rate)$')) THEN COLUMNS('_(ms|mb|rate)$') END
    FROM compact_metrics
), statistics AS (
    SELECT failure_mode, MAP {
        'heap_flat': stddev_pop(heap_mb),
        'tail_ratio': max(p99_latency_ms / nullif(p50_latency_ms, 0)),
        'heap_p99_corr': abs(corr(heap_mb, p99_latency_ms)),
        'gc_p99_corr': corr(gc_pause_ms, p99_latency_ms),
        'miss_floor': min(cache_miss_rate),
        'miss_db_corr': corr(cache_miss_rate, db_p99_ms)
    } AS found
    FROM readings
    GROUP BY failure_mode
), checks (failure_mode, check_name, direction, threshold) AS (
    VALUES ('LATENCY_SPIKE', 'heap_flat', -1, 40), ('LATENCY_SPIKE', 'tail_ratio', 1, 5),
        ('LATENCY_SPIKE', 'heap_p99_corr', -1, 0.4), ('LATENCY_SPIKE', 'gc_p99_corr', 1, 0.3),
        ('CACHE_STAMPEDE', 'miss_floor', 1, 0.8), ('CACHE_STAMPEDE', 'miss_db_corr', 1, 0.35),
        ('CACHE_STAMPEDE', 'heap_flat', -1, 40)
)
SELECT failure_mode, check_name, nullif(found[check_name], 'NaN'::DOUBLE) AS observed,
    threshold::DOUBLE AS bound,
    CASE WHEN found IS NULL THEN 'skipped' WHEN sign(observed - bound) = direction THEN 'passed'
        ELSE 'failed' END AS outcome
FROM checks LEFT JOIN statistics USING (failure_mode)
