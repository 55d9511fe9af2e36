-- uses: log_rows
SELECT signature AS template, row_number() OVER (ORDER BY signature) AS template_id,
    max(len(tokens))::INT AS token_count, count(*) AS size,
    count(DISTINCT nullif(episode_id, '')) AS episodes, min(ingest_seq) AS first_ingest_seq
FROM log_rows
WHERE log_message != ''
GROUP BY signature
