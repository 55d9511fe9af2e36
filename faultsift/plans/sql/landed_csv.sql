-- The lines of the CSV feeds that are not skipped; fields is null unless a line is well-formed.
WITH lines AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM landing_lines
    WHERE feed IN ('metrics', 'logs', 'spans')
        AND line != '' AND NOT starts_with(line, 'episode_id,')
), unquoted AS (
    SELECT line_seq, feed, file_name,
        CASE WHEN array_to_string(pieces, ',') = line
            AND len(pieces) = CASE feed WHEN 'metrics' THEN 33 WHEN 'logs' THEN 8 ELSE 14 END
        THEN list_transform(
            list_transform(pieces, lambda p: if(p[1] = '"', replace(p[2:-2], '""', '"'), p)),
            lambda cell: CASE WHEN cell NOT IN $MISSING THEN cell END
        ) END AS fields,
        regexp_replace(fields[5], $PADDING, '', 'g') AS digits
    FROM lines
)
SELECT * EXCLUDE (digits),
    list_transform(fields, lambda cell: CASE
        WHEN regexp_full_match(cell, $NUMBER) AND isfinite(TRY_CAST(cell AS DOUBLE))
        THEN TRY_CAST(cell AS DOUBLE) END) AS numbers,
    CASE WHEN regexp_full_match(digits, '\d{1,10}') THEN make_timestamp(digits::BIGINT * 1000000)
        WHEN regexp_full_match(digits, '\d{13}') THEN make_timestamp(digits::BIGINT * 1000)
        END AS event_time
FROM unquoted
