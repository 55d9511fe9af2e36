-- uses: unique_spans
SELECT trace_id, list(span_id ORDER BY is_root DESC, span_id) AS span_ids,
    list(span_name ORDER BY is_root DESC, span_id) AS span_names, count(*)::INT AS span_count,
    (count(*) FILTER (failed))::INT AS error_spans, max(ms) AS longest_span_ms
FROM unique_spans
GROUP BY trace_id
