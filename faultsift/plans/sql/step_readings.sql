-- One row per clean step and measure.
-- uses: clean_steps
SELECT episode_id, elapsed_s, failure_mode, measure, value
FROM clean_steps UNPIVOT INCLUDE NULLS (value FOR measure IN (
    COLUMNS(* EXCLUDE (ingest_seq, episode_id, failure_mode, service, source, elapsed_s,
        timestamp, circuit_breaker_state, time_unit, event_time))
))
