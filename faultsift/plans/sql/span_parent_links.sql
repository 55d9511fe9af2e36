-- uses: unique_spans
SELECT child.trace_id, child.span_id, child.span_name, child.parent_span_id,
    parent.span_id IS NOT NULL AS parent_found, parent.span_name AS parent_name,
    parent.span_status AS parent_status,
    CASE WHEN parent.ms > 0 THEN child.ms / parent.ms END AS share_of_parent
FROM unique_spans child
LEFT JOIN unique_spans parent
    ON parent.trace_id = child.trace_id AND parent.span_id = child.parent_span_id
WHERE NOT child.is_root
