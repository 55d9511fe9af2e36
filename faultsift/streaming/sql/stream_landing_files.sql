-- uses: landed_csv, landed_traces
WITH judged AS (
    SELECT line_seq, fields IS NOT NULL AS loaded FROM landed_csv
    UNION ALL
    SELECT line_seq, reason IS NULL FROM landed_traces
    UNION ALL
    SELECT line_seq, false
    FROM landing_lines
    WHERE feed NOT IN ('metrics', 'logs', 'spans', 'traces') AND line != ''
)
SELECT feed, file_name, count(*) AS line_count, count(*) FILTER (loaded) AS loaded_lines,
    count(*) FILTER (loaded IS NULL) AS skipped_lines, count(*) FILTER (NOT loaded) AS corrupt_lines
FROM landing_lines LEFT JOIN judged USING (line_seq)
GROUP BY feed, file_name
