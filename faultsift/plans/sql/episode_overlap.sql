-- uses: raw_labels
WITH episodes AS (
    SELECT episode_id, count(*) FILTER (dataset = 'metrics') AS measured,
        count(*) FILTER (dataset = 'logs') AS logged,
        CASE WHEN logged = 0 THEN 'metrics_only' WHEN measured = 0 THEN 'logs_only'
            ELSE 'both' END AS presence
    FROM raw_labels
    WHERE dataset != 'spans' AND episode_id IS NOT NULL
    GROUP BY episode_id
)
SELECT presence, count(episode_id) AS episodes,
    count(episode_id) / greatest(sum(count(episode_id)) OVER (), 1) AS episode_share,
    coalesce(sum(measured), 0)::BIGINT AS metric_rows, coalesce(sum(logged), 0)::BIGINT AS log_rows
FROM (VALUES ('both'), ('metrics_only'), ('logs_only')) kinds (presence)
LEFT JOIN episodes USING (presence)
GROUP BY presence
