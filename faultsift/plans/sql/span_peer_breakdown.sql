-- uses: unique_spans
SELECT coalesce(service, '') AS service, span_name, coalesce(peer_service, '') AS peer_service,
    count(*) AS span_count, count(DISTINCT trace_id) AS traces,
    count(*) FILTER (failed) AS error_spans, avg(failed::INT) AS error_share,
    avg(ms) AS mean_ms, max(ms) AS max_ms
FROM unique_spans
GROUP BY ALL
