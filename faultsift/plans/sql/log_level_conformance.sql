-- uses: logs_clean
WITH expected AS (
    SELECT failure_mode, coalesce(exception_type, '') AS exception,
        CASE WHEN log_level = 'INFO' THEN 1 WHEN log_level IN ('WARN', 'WARNING') THEN 2
            WHEN log_level = 'ERROR' THEN 3 WHEN log_level IN ('CRITICAL', 'FATAL') THEN 4
            ELSE 0 END AS level
    FROM mode_defaults
)
SELECT failure_mode, count(level) > 0 AS has_default, count(ingest_seq) AS line_count,
    if(has_default, count(*) FILTER (severity = level), NULL) AS level_matches,
    if(has_default, count(*) FILTER (severity > level), NULL) AS above_level,
    if(has_default, count(*) FILTER (exception_type = exception), NULL) AS exception_matches
FROM logs_clean FULL JOIN expected USING (failure_mode)
GROUP BY failure_mode
