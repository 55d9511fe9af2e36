-- uses: log_rows
WITH listed AS (
    SELECT ingest_seq, list_filter(tokens, lambda token: regexp_matches(token, '^\w+=')) AS fields
    FROM log_rows
), fields AS (
    SELECT ingest_seq, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS field
    FROM listed
)
SELECT ingest_seq, field_no, split_part(field, '=', 1) AS field_name,
    field[length(field_name) + 2:] AS field_text,
    TRY_CAST(regexp_extract(field_text, '^(-?\d+(\.\d+)?)[A-Za-z%]*$', 1) AS DOUBLE) AS field_value,
    CASE WHEN field_value IS NOT NULL THEN ltrim(field_text, '-.0123456789') END AS unit
FROM fields
