-- uses: clean_steps, ingest_metrics_csv
WITH landed AS (
    FROM ingest_metrics_csv
    QUALIFY line_seq = min(line_seq) OVER (PARTITION BY episode_id, elapsed_s)
        AND episode_id IS NOT NULL AND elapsed_s IS NOT NULL AND failure_mode IS NOT NULL
), merged AS (
    FROM clean_steps
    UNION ALL BY NAME
    FROM landed ANTI JOIN clean_steps USING (episode_id, elapsed_s)
)
SELECT episode_id, count(ingest_seq) AS stored_rows, count(line_seq) AS inserted_rows,
    max(elapsed_s) AS last_elapsed_s, avg(cpu_utilization) AS cpu_mean
FROM merged
GROUP BY episode_id
