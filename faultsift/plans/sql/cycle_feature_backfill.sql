-- uses: stream_window_metric_features, stream_cycle_log_job
SELECT measured.*, coalesce(COLUMNS('^log_'), 0)
FROM stream_window_metric_features measured
LEFT JOIN stream_cycle_log_job USING (episode_id, cycle_start)
