-- uses: raw_labels, dataset_profile
SELECT dataset, coalesce(failure_mode, '') AS failure_mode, false AS is_total,
    count(*) AS row_count, count(DISTINCT episode_id) AS episodes
FROM raw_labels
GROUP BY ALL
UNION ALL
SELECT dataset, '', true, row_count, episodes FROM dataset_profile
