-- The metric features of whole episodes and of each of their minutes.
-- uses: clean_steps
SELECT episode_id, date_trunc('minute', event_time) AS cycle_start,
    grouping(date_trunc('minute', event_time)) = 1 AS whole_episode,
    arg_min(failure_mode, elapsed_s) AS failure_mode,
    count(*) AS step_count,
    avg(cpu_utilization) AS cpu_mean,
    max(cpu_utilization) AS cpu_max,
    stddev_pop(cpu_utilization) AS cpu_std,
    CASE WHEN count(*) = 1 THEN 0 WHEN count(cpu_utilization) = count(*)
        THEN regr_slope(cpu_utilization, elapsed_s) END AS cpu_slope,
    avg(memory_utilization) AS memory_mean,
    max(memory_utilization) AS memory_max,
    CASE WHEN count(*) = 1 THEN 0 WHEN count(memory_utilization) = count(*)
        THEN regr_slope(memory_utilization, elapsed_s) END AS memory_growth_rate,
    avg(heap_mb) AS heap_mean,
    max(heap_mb) AS heap_max,
    avg(p50_latency) AS p50_mean,
    avg(p95_latency) AS p95_mean,
    avg(p99_latency) AS p99_mean,
    stddev_pop(p99_latency) AS latency_std,
    CASE WHEN count(*) = 1 THEN 0 WHEN count(p99_latency) = count(*)
        THEN regr_slope(p99_latency, elapsed_s) END AS latency_slope,
    avg(rps) AS throughput_mean,
    stddev_pop(rps) AS throughput_std,
    avg(cache_hit_rate) AS cache_hit_ratio,
    avg(cache_miss_rate) AS cache_miss_ratio,
    avg(db_p99) AS db_latency_mean,
    max(active_connections) AS db_connections_max,
    avg(network_errors) AS network_errors_mean,
    avg(error_rate) AS error_rate_mean,
    max(error_rate) AS error_rate_max,
    avg(gc_pause_p99) AS gc_pause_mean,
    max(gc_pause_p99) AS gc_pause_max,
    avg(disk_read_latency) AS disk_read_mean,
    avg(disk_write_latency) AS disk_write_mean,
    count(*) FILTER (lower(circuit_breaker_state) = 'open') / count(*) AS cb_open_ratio
FROM clean_steps
GROUP BY GROUPING SETS ((episode_id), (episode_id, date_trunc('minute', event_time)))
