WITH cells AS (
    SELECT 'metrics' AS dataset, * FROM metric_samples
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq))))
    UNION ALL
    SELECT 'logs', * FROM log_lines
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingest_seq))))
)
SELECT dataset, column_name, count(*) AS row_count,
    count(*) FILTER (cell IS NULL OR cell IN $MISSING) AS missing_cells,
    count(*) FILTER (
        column_name NOT IN ('episode_id', 'failure_mode', 'service', 'source',
            'circuit_breaker_state', 'log_level', 'exception_type', 'log_message')
        AND cell NOT IN $MISSING
        AND (regexp_full_match(cell, $NUMBER) AND isfinite(TRY_CAST(cell AS DOUBLE))) IS NOT TRUE
    ) AS unreadable_cells,
    missing_cells + unreadable_cells = 0 AS complete
FROM cells
GROUP BY dataset, column_name
