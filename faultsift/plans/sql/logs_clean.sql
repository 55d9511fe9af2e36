-- uses: log_rows
SELECT * EXCLUDE (is_first, event_time, tokens, masked, signature) FROM log_rows WHERE is_first
