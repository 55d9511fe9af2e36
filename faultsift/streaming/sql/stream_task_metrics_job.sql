SELECT status, le, count(*) FILTER (duration_ms / 1000 <= le::DOUBLE) AS bucket_count,
    count(*) AS task_total, sum(duration_ms / 1000) AS duration_sum_s
FROM (
    SELECT *, unnest(['0.1', '0.3', '0.5', '0.8', '1.2', '1.5', '2', '+Inf']) AS le FROM task_runs
)
GROUP BY ALL
