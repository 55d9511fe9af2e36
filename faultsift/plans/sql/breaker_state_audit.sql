-- uses: clean_steps
WITH coded AS (
    SELECT episode_id, coalesce(service, '') AS service,
        CASE lower(circuit_breaker_state) WHEN 'open' THEN 2 WHEN 'half-open' THEN 1
            WHEN 'closed' THEN 0 ELSE -1 END AS reported_code,
        coalesce((error_rate > 0.4)::INT + (error_rate > 0.2)::INT, -1) AS expected_code
    FROM clean_steps
)
SELECT service, reported_code, expected_code, count(*) AS step_count,
    count(DISTINCT episode_id) AS episodes,
    reported_code = expected_code AND reported_code != -1 AS agrees
FROM coded
GROUP BY service, reported_code, expected_code
