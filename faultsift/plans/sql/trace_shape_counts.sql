-- uses: span_parent_links
WITH shapes AS (
    SELECT count(DISTINCT span_id) AS span_count,
        count(DISTINCT span_id) FILTER (parent_found IS NULL) AS root_count,
        count(DISTINCT span_id) FILTER (NOT parent_found) AS orphan_count,
        count(*) - span_count AS surplus
    FROM trace_spans LEFT JOIN span_parent_links USING (trace_id, span_id)
    GROUP BY trace_id
)
SELECT span_count, root_count, orphan_count, count(*) AS traces, sum(surplus)::BIGINT AS resent_rows
FROM shapes
GROUP BY ALL
