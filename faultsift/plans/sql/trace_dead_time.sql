-- uses: listed_spans
WITH roots AS (
    FROM listed_spans
    WHERE span IS NOT NULL AND coalesce(span.parent_span_id, '') = ''
    QUALIFY count(*) OVER (PARTITION BY trace_id) = 1 AND isfinite(span.duration_ms)
), traces AS (
    SELECT root.trace_id, root.failure_mode, root.gc_event, root.span.duration_ms AS root_ms,
        count(child.span_no)::INT AS child_count,
        coalesce(list(child.span.duration_ms ORDER BY child.span_no)
            FILTER (isfinite(child.span.duration_ms)), [0]) AS durations
    FROM roots root LEFT JOIN listed_spans child ON child.trace_id = root.trace_id
        AND child.span.parent_span_id = root.span.span_id AND child.span_no != root.span_no
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), round(list_sum(durations), 2) AS children_ms,
    round(root_ms - list_sum(durations), 2) AS gap_ms,
    gap_ms > 20 AND list_max(durations) <= 35 AS stalled
FROM traces
