-- uses: matched_rows
SELECT episode_id, count(*) AS novel_lines, min(ingest_seq) AS first_ingest_seq,
    arg_min(log_message, ingest_seq) AS first_message,
    arg_min(template_id, ingest_seq) AS first_template_id, max(severity) AS max_severity
FROM matched_rows
WHERE is_novel AND episode_id != ''
GROUP BY episode_id
