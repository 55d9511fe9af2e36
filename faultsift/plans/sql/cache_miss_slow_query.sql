-- uses: listed_spans
SELECT trace_id, service, failure_mode, count(*)::INT AS slow_queries,
    max(span.duration_ms) AS slowest_ms,
    sum(
        TRY_CAST(regexp_extract(span.attributes['db.rows_examined'], '^\d{1,12}$') AS BIGINT)
    )::BIGINT
        AS rows_examined
FROM listed_spans query
WHERE span.operation = 'db_query' AND span.duration_ms > 35
    AND isfinite(span.duration_ms) AND isfinite(span.start_offset_ms)
    AND EXISTS (
        FROM listed_spans miss
        WHERE miss.trace_id = query.trace_id AND miss.span.operation = 'cache_lookup'
            AND miss.span.attributes['cache.result'] = 'MISS'
            AND isfinite(miss.span.start_offset_ms)
            AND miss.span.start_offset_ms < query.span.start_offset_ms
    )
GROUP BY ALL
