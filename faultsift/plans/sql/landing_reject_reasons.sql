-- uses: landed_csv, landed_traces
WITH judged AS (
    SELECT line_seq, feed, file_name, CASE
        WHEN fields IS NULL THEN format('not {} well-formed CSV fields',
            CASE feed WHEN 'metrics' THEN 33 WHEN 'logs' THEN 8 ELSE 14 END)
        WHEN feed = 'logs' AND fields[1] IS NULL THEN 'no episode'
        WHEN feed = 'logs' AND event_time IS NULL THEN 'no time'
        WHEN feed = 'spans' AND fields[14] IS NULL THEN 'no trace id'
        WHEN feed = 'spans' AND fields[6] IS NULL THEN 'no span id' END AS reason
    FROM landed_csv
    UNION ALL
    SELECT line_seq, feed, file_name, reason FROM landed_traces
    UNION ALL
    SELECT line_seq, feed, file_name, 'unknown feed'
    FROM landing_lines
    WHERE feed NOT IN ('metrics', 'logs', 'spans', 'traces') AND line != ''
)
SELECT feed, file_name, reason, count(*) AS line_count, min(line_seq) AS first_line_seq
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
