-- uses: matched_rows
SELECT episode_id,
    row_number() OVER (PARTITION BY episode_id ORDER BY timestamp, ingest_seq) AS line_no,
    ingest_seq, log_message AS raw_line, template_id
FROM matched_rows
WHERE is_first
