-- Each span once, with its duration if that is finite.
SELECT DISTINCT *, coalesce(parent_span_id, '') = '' AS is_root,
    span_status IS NOT DISTINCT FROM 'ERROR' AS failed,
    CASE WHEN isfinite(span_duration_ms) THEN span_duration_ms END AS ms
FROM trace_spans
