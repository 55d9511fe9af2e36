-- uses: landed_csv
SELECT line_seq, fields[1] AS episode_id, coalesce(fields[2], '') AS failure_mode,
    coalesce(fields[3], '') AS service, numbers[4] AS elapsed_s, event_time,
    upper(regexp_replace(coalesce(fields[6], ''), $PADDING, '', 'g')) AS log_level,
    regexp_replace(coalesce(fields[7], ''), $PADDING, '', 'g') AS exception_type,
    regexp_replace(coalesce(fields[8], ''), $PADDING, '', 'g') AS log_message
FROM landed_csv
WHERE feed = 'logs' AND fields[1] IS NOT NULL AND event_time IS NOT NULL
QUALIFY line_seq = min(line_seq) OVER (PARTITION BY fields)
