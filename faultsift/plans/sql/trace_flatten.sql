-- uses: listed_spans
SELECT trace_id, span_no, timestamp, failure_mode, span.span_id, span.parent_span_id,
    span.operation, span.service, span.start_offset_ms, span.duration_ms, span.status,
    coalesce(list_sort(list_transform(
        map_entries(span.attributes), lambda entry: concat(entry.key, '=', entry.value)
    )), []) AS attribute_pairs
FROM listed_spans
