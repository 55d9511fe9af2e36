-- Log features and level counts over each episode's distinct lines.
-- uses: matched_rows
SELECT episode_id, first(failure_mode ORDER BY timestamp, ingest_seq) AS failure_mode,
    count(*) AS log_count,
    max(severity) AS log_max_severity,
    count(*) FILTER (severity = 4) AS log_critical_count,
    bool_or(exception_type != '')::INT AS log_has_exception,
    bool_or(is_novel)::INT AS log_has_novel_template,
    max(exception_code) AS log_exception_type_encoded,
    round_even(log_critical_count * 1000000 / log_count, 0) / 1000000 AS log_severity_ratio,
    count(*) FILTER (severity = 3) AS error_count,
    count(*) FILTER (severity = 2) AS warning_count
FROM matched_rows
WHERE is_first
GROUP BY episode_id
