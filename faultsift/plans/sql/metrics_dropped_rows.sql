-- uses: typed_metrics
WITH readings AS (
    SELECT ingest_seq, episode_id, elapsed_s, failure_mode,
        min(ingest_seq) OVER (PARTITION BY episode_id, elapsed_s) AS first_seq,
        [*COLUMNS(* EXCLUDE (ingest_seq, episode_id, failure_mode, service, source, elapsed_s,
            timestamp, circuit_breaker_state, time_unit, event_time))] AS measures
    FROM typed_metrics
)
SELECT own.ingest_seq,
    CASE WHEN own.episode_id IS NULL THEN 'no_episode'
        WHEN own.elapsed_s IS NULL THEN 'no_elapsed'
        WHEN own.ingest_seq > own.first_seq THEN 'repeat'
        WHEN own.failure_mode IS NULL THEN 'no_label' END AS reason,
    CASE WHEN reason = 'repeat' THEN own.first_seq END AS first_ingest_seq,
    CASE WHEN reason = 'repeat' THEN len(list_filter(
        list_zip(own.measures, original.measures), lambda pair: pair[1] IS DISTINCT FROM pair[2]
    ))::INT END AS differing_measures
FROM readings own JOIN readings original ON original.ingest_seq = own.first_seq
WHERE reason IS NOT NULL
