-- uses: clean_steps, logs_clean, unique_spans
WITH measured AS (
    SELECT episode_id, count(*) AS metric_steps, max(p99_latency) AS p99_max,
        max(error_rate) AS error_rate_max
    FROM clean_steps GROUP BY episode_id
), logged AS (
    SELECT episode_id, count(*) AS log_count, count(*) FILTER (severity >= 3) AS severe_lines
    FROM logs_clean WHERE episode_id != '' GROUP BY episode_id
), traced AS (
    SELECT episode_id, count(*) AS span_count, count(DISTINCT trace_id) AS traces,
        count(DISTINCT trace_id) FILTER (failed) AS failed_traces
    FROM unique_spans WHERE episode_id NOT IN $MISSING GROUP BY episode_id
)
SELECT episode_id, p99_max, error_rate_max,
    coalesce(COLUMNS(* EXCLUDE (episode_id, p99_max, error_rate_max)), 0)
FROM measured FULL JOIN logged USING (episode_id) FULL JOIN traced USING (episode_id)
