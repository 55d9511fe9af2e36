-- Episode and label of every raw row of the three data sets, null where missing.
SELECT dataset,
    CASE WHEN episode_id NOT IN $MISSING THEN episode_id END AS episode_id,
    CASE WHEN failure_mode NOT IN $MISSING THEN failure_mode END AS failure_mode
FROM (
    SELECT 'metrics' AS dataset, episode_id, failure_mode FROM metric_samples
    UNION ALL SELECT 'logs', episode_id, failure_mode FROM log_lines
    UNION ALL SELECT 'spans', episode_id, failure_mode FROM trace_spans
)
