-- Every log row, repeats included, normalised and split into tokens.
WITH filled AS (
    SELECT ingest_seq,
        CASE WHEN COLUMNS(* EXCLUDE (ingest_seq)) NOT IN $MISSING
            THEN COLUMNS(* EXCLUDE (ingest_seq)) ELSE '' END
    FROM log_lines
), trimmed AS (
    SELECT * REPLACE (
            upper(regexp_replace(log_level, $PADDING, '', 'g')) AS log_level,
            regexp_replace(exception_type, $PADDING, '', 'g') AS exception_type,
            regexp_replace(log_message, $PADDING, '', 'g') AS log_message
        ),
        regexp_replace(timestamp, $PADDING, '', 'g') AS digits,
        ingest_seq = min(ingest_seq) OVER (
            PARTITION BY episode_id, failure_mode, service, elapsed_s, timestamp,
                filled.log_level, filled.exception_type, filled.log_message
        ) AS is_first
    FROM filled
)
SELECT * EXCLUDE (digits),
    CASE WHEN log_level = 'INFO' THEN 1 WHEN log_level IN ('WARN', 'WARNING') THEN 2
        WHEN log_level = 'ERROR' THEN 3 WHEN log_level IN ('CRITICAL', 'FATAL') THEN 4
        ELSE 0 END AS severity,
    CASE exception_type WHEN 'RuntimeException' THEN 1 WHEN 'SocketTimeoutException' THEN 2
        WHEN 'NullPointerException' THEN 3 WHEN 'SystemOverloadException' THEN 4
        ELSE 0 END AS exception_code,
    CASE WHEN regexp_full_match(digits, '\d{1,10}') THEN make_timestamp(digits::BIGINT * 1000000)
        WHEN regexp_full_match(digits, '\d{13}') THEN make_timestamp(digits::BIGINT * 1000)
        END AS event_time,
    regexp_extract_all(log_message, $TOKEN) AS tokens,
    list_transform(tokens, lambda token: if(regexp_matches(token, '\d'), '<*>', token)) AS masked,
    array_to_string(masked, ' ') AS signature
FROM trimmed
