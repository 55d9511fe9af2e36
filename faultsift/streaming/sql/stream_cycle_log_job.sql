-- uses: matched_rows
SELECT episode_id, date_trunc('minute', event_time) AS cycle_start,
    count(*) AS log_count,
    max(severity) AS log_max_severity,
    count(*) FILTER (severity = 4) AS log_critical_count,
    bool_or(exception_type != '')::INT AS log_has_exception,
    bool_or(is_novel)::INT AS log_has_novel_template,
    max(exception_code) AS log_exception_type_encoded,
    round_even(log_critical_count * 1000000 / log_count, 0) / 1000000 AS log_severity_ratio,
    coalesce(list(template_id ORDER BY ingest_seq) FILTER (log_message != ''), [])
        AS _log_template_ids_seen,
    list(log_message ORDER BY ingest_seq) AS _log_raw_lines
FROM matched_rows
WHERE event_time IS NOT NULL
GROUP BY episode_id, cycle_start
