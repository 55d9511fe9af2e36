-- uses: raw_labels
WITH totals AS (
    SELECT dataset, count(raw.dataset) AS row_count,
        count(raw.dataset) - count(episode_id) AS rows_without_episode,
        count(DISTINCT episode_id) AS episodes, count(DISTINCT failure_mode) AS modes
    FROM (VALUES ('metrics'), ('logs'), ('spans')) names (dataset)
    LEFT JOIN raw_labels raw USING (dataset)
    GROUP BY dataset
), sizes AS (
    SELECT dataset, count(*) AS size FROM raw_labels WHERE episode_id IS NOT NULL
    GROUP BY dataset, episode_id
)
SELECT totals.*, min(size) AS min_episode_rows, avg(size) AS mean_episode_rows,
    max(size) AS max_episode_rows
FROM totals LEFT JOIN sizes USING (dataset)
GROUP BY ALL
