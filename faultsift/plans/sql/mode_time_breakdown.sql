-- uses: unique_spans
WITH timed AS (
    SELECT coalesce(failure_mode, '') AS failure_mode, span_name, ms,
        greatest(0, ms - (
            SELECT coalesce(sum(child.ms), 0) FROM unique_spans child
            WHERE child.trace_id = parent.trace_id AND child.parent_span_id = parent.span_id
                AND child.ms >= 0 AND NOT child.is_root
        )) AS own
    FROM unique_spans parent
    WHERE ms >= 0
)
SELECT failure_mode, span_name, count(*) AS span_count, sum(ms) AS total_ms, sum(own) AS own_ms,
    sum(own) / nullif(sum(sum(own)) OVER (PARTITION BY failure_mode), 0) AS own_share
FROM timed
GROUP BY failure_mode, span_name
