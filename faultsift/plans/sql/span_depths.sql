-- uses: unique_spans, span_parent_links
WITH RECURSIVE reached AS (
    (
        SELECT trace_id, span_id, 'rooted' AS outcome, span_id AS root_span_id, 0 AS depth
        FROM unique_spans WHERE is_root
        UNION ALL
        SELECT trace_id, span_id, 'orphaned', NULL, NULL
        FROM span_parent_links WHERE NOT parent_found
    )
    UNION ALL
    SELECT child.trace_id, child.span_id, outcome, root_span_id, depth + 1
    FROM reached JOIN unique_spans child
        ON child.trace_id = reached.trace_id AND child.parent_span_id = reached.span_id
    WHERE NOT child.is_root
)
SELECT trace_id, span_id, coalesce(outcome, 'looped') AS outcome, root_span_id, depth
FROM unique_spans LEFT JOIN reached USING (trace_id, span_id)
