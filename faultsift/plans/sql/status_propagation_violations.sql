-- uses: unique_spans
SELECT trace_id, bool_or(is_root AND failed) AS root_failed,
    count(*) FILTER (span_name = 'db.query') AS db_spans,
    count(*) FILTER (span_name = 'db.query' AND failed) AS failed_db_spans,
    count(*) FILTER (span_name = 'downstream.call' AND failed) AS failed_calls
FROM unique_spans
GROUP BY trace_id
HAVING bool_or(is_root) AND db_spans > 0 AND root_failed != (failed_db_spans > 0)
