-- uses: clean_steps
SELECT episode_id, count(*) AS step_count, count(*) FILTER (ratio > 5) AS spike_steps,
    min(elapsed_s) FILTER (ratio > 5) AS first_spike_s, max(ratio) AS max_ratio,
    first(elapsed_s ORDER BY ratio DESC, elapsed_s) AS peak_elapsed_s,
    first(gc_pause_p99 ORDER BY ratio DESC, elapsed_s) AS peak_gc_pause_ms
FROM (SELECT *, p99_latency / nullif(p50_latency, 0) AS ratio FROM clean_steps)
WHERE ratio IS NOT NULL
GROUP BY episode_id
HAVING spike_steps > 0
