-- Every raw metric row, typed, with the time that its timestamp text names.
-- uses: metric_cells
WITH texts AS (
    SELECT ingest_seq, episode_id, failure_mode, service, source, circuit_breaker_state,
        regexp_replace(timestamp, $PADDING, '', 'g') AS digits
    FROM metric_cells
), numeric_cells AS (
    SELECT * EXCLUDE (episode_id, failure_mode, service, source, circuit_breaker_state)
    FROM metric_cells
), numbers AS (
    SELECT ingest_seq,
        CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE (ingest_seq)), $NUMBER)
            AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE (ingest_seq)) AS DOUBLE))
            THEN TRY_CAST(COLUMNS(* EXCLUDE (ingest_seq)) AS DOUBLE) END
    FROM numeric_cells
)
SELECT * EXCLUDE (digits),
    CASE WHEN regexp_full_match(digits, '\d{1,10}') THEN 's'
        WHEN regexp_full_match(digits, '\d{13}') THEN 'ms' END AS time_unit,
    make_timestamp(
        TRY_CAST(digits AS BIGINT) * CASE time_unit WHEN 's' THEN 1000000 WHEN 'ms' THEN 1000 END
    ) AS event_time
FROM texts JOIN numbers USING (ingest_seq)
