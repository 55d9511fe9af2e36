-- uses: landed_csv
SELECT fields[14] AS trace_id, fields[6] AS span_id, line_seq, fields[1] AS episode_id,
    fields[2] AS failure_mode, fields[3] AS service, numbers[4] AS elapsed_s, event_time,
    fields[7] AS parent_span_id, fields[8] AS span_name, fields[9] AS db_operation_type,
    numbers[10] AS span_duration_ms, fields[11] AS span_status, fields[12] AS peer_service,
    fields[13] AS service_version
FROM landed_csv
WHERE feed = 'spans' AND trace_id IS NOT NULL AND span_id IS NOT NULL
QUALIFY line_seq = min(line_seq) OVER (PARTITION BY trace_id, span_id)
