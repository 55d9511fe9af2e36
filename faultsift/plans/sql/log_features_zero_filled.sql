-- uses: episode_metric_features, episode_log_tallies
SELECT episode_id, measured.failure_mode, log_count IS NOT NULL AS has_logs,
    coalesce(COLUMNS('^log_|_count$'), 0)
FROM episode_metric_features measured LEFT JOIN episode_log_tallies USING (episode_id)
