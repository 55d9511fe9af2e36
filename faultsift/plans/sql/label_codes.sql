-- uses: episode_metric_features
SELECT episode_id, failure_mode, (dense_rank() OVER (ORDER BY failure_mode) - 1)::INT AS label_code
FROM episode_metric_features
