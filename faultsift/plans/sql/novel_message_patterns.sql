-- uses: matched_rows
SELECT signature AS pattern,
    count(*) FILTER (template_id = -1) AS unmatched_lines,
    count(*) FILTER (template_id != -1) AS unknown_id_lines,
    count(DISTINCT nullif(episode_id, '')) AS episodes,
    count(DISTINCT nullif(service, '')) AS services,
    min(ingest_seq) AS first_ingest_seq,
    arg_min(log_message, ingest_seq) AS example
FROM matched_rows
WHERE is_novel
GROUP BY signature
