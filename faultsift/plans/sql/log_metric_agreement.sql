-- uses: log_rows, clean_steps
WITH quotes AS (
    SELECT episode_id,
        CASE WHEN regexp_full_match(elapsed_s, $NUMBER) THEN TRY_CAST(elapsed_s AS DOUBLE) END
            AS elapsed_s,
        list_filter(tokens, lambda word: regexp_full_match(word, 'p99=\d{1,15}ms'))[1][5:-3]::BIGINT
            AS quoted
    FROM log_rows
    WHERE is_first AND episode_id != ''
)
SELECT episode_id, count(*) AS quoting_lines, count(p99_latency) AS compared_lines,
    count(*) FILTER (abs(quoted - p99_latency) > 1) AS disagreeing_lines,
    max(abs(quoted - p99_latency)) AS max_difference_ms
FROM quotes LEFT JOIN clean_steps USING (episode_id, elapsed_s)
WHERE quoted IS NOT NULL
GROUP BY episode_id
