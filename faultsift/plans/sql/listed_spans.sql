-- The elements of each nested trace's span list; copies of a trace count once.
SELECT trace_id, timestamp, service, failure_mode, gc_event,
    generate_subscripts(spans, 1)::INT AS span_no, unnest(spans) AS span
FROM (SELECT DISTINCT ON (trace_id) * FROM trace_trees)
