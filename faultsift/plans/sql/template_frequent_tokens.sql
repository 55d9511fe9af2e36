-- uses: log_rows
WITH words AS (
    SELECT ingest_seq, signature, len(masked)::INT AS token_count, masked[1] AS first_token,
        generate_subscripts(masked, 1) AS place, unnest(masked) AS word
    FROM log_rows
), judged AS (
    SELECT *, 10 * count(*) OVER (PARTITION BY token_count, first_token, place, word)
        < count(*) OVER (PARTITION BY token_count, first_token, place) AS rare
    FROM words
), lines AS (
    SELECT signature, token_count, string_agg(if(rare, '<*>', word), ' ' ORDER BY place) AS template
    FROM judged
    GROUP BY ingest_seq, signature, token_count
)
SELECT template, token_count, count(*) AS size, count(DISTINCT signature) AS signatures
FROM lines
GROUP BY template, token_count
