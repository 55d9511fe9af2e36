-- uses: matched_rows
SELECT failure_mode, template_id, count(*) AS line_count,
    count(DISTINCT nullif(episode_id, '')) AS episodes,
    count(*) / sum(count(*)) OVER (PARTITION BY failure_mode) AS share_of_mode,
    count(*) / sum(count(*)) OVER (PARTITION BY template_id) AS share_of_template
FROM matched_rows
WHERE log_message != ''
GROUP BY failure_mode, template_id
