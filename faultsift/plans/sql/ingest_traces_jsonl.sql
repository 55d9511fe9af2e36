-- uses: landed_traces
SELECT line_seq, true AS accepted, doc ->> 'trace_id' AS trace_id,
    TRY_CAST(doc ->> 'timestamp' AS BIGINT) AS timestamp,
    if(json_type(doc, 'service') = 'VARCHAR', doc ->> 'service', NULL) AS service,
    if(json_type(doc, 'failure_mode') = 'VARCHAR', doc ->> 'failure_mode', NULL) AS failure_mode,
    if(json_type(doc, 'gc_event') = 'BOOLEAN', (doc ->> 'gc_event') = 'true', NULL) AS gc_event,
    len(spans)::INT AS span_count,
    len(json_extract(doc, '$.spans[*].attributes.*'))::INT AS attribute_count,
    list_max(list_transform(spans, lambda span: CASE
        WHEN json_type(span, 'duration_ms') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (span ->> 'duration_ms')::DOUBLE END)) AS longest_span_ms
FROM landed_traces
WHERE reason IS NULL
UNION ALL BY NAME
SELECT line_seq, false AS accepted FROM landed_traces WHERE reason IS NOT NULL
