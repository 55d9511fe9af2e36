-- The non-empty lines of the trace feed as JSON, with the reason if one is rejected.
SELECT line_seq, feed, file_name, TRY_CAST(line AS JSON) AS doc,
    json_extract(doc, '$.spans[*]') AS spans,
    CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not one JSON object'
        WHEN json_type(doc, 'trace_id') IS DISTINCT FROM 'VARCHAR' OR (doc ->> 'trace_id') = ''
            THEN 'no trace id'
        WHEN json_type(doc, 'timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            THEN 'timestamp is no integer'
        WHEN json_type(doc, 'spans') NOT IN ('NULL', 'ARRAY')
            OR len(list_filter(spans, lambda span: json_type(span) IS DISTINCT FROM 'OBJECT')) > 0
            THEN 'spans are no array of objects' END AS reason
FROM landing_lines
WHERE feed = 'traces' AND line != ''
