-- The rows of the feature matrix without their split.
-- uses: episode_metric_features, episode_log_features
SELECT measured.*, logged.* EXCLUDE (episode_id, failure_mode)
FROM episode_metric_features measured JOIN episode_log_features logged USING (episode_id)
