-- uses: clean_steps, log_rows
WITH sightings AS (
    SELECT episode_id, failure_mode AS label, elapsed_s AS step, NULL AS line FROM clean_steps
    UNION ALL
    SELECT episode_id, failure_mode, NULL, ingest_seq FROM log_rows WHERE episode_id != ''
)
SELECT episode_id,
    TRY_CAST(regexp_extract(episode_id, '(?s)^ep_(\d{5,18})_.+$', 1) AS BIGINT) AS episode_no,
    CASE regexp_extract(episode_id, '(?s)^ep_\d{5,18}_(.+)$', 1)
        WHEN '' THEN NULL WHEN 'LS' THEN 'LATENCY_SPIKE' WHEN 'CS' THEN 'CACHE_STAMPEDE'
        ELSE regexp_replace(episode_id, '^ep_\d+_', '') END AS id_label,
    arg_min(label, step) AS metric_label,
    nullif(arg_min(label, line), '') AS log_label,
    count(DISTINCT nullif(label, ''))::INT AS label_count,
    label_count = 1 AND max(label) IS NOT DISTINCT FROM id_label AS consistent
FROM sightings
GROUP BY episode_id
