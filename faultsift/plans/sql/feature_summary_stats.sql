-- uses: unsplit_matrix
WITH names AS (
    SELECT column_name AS feature, (row_number() OVER ())::INT AS feature_no
    FROM (DESCRIBE SELECT * EXCLUDE (episode_id, failure_mode) FROM unsplit_matrix)
), cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (episode_id, failure_mode))::DOUBLE FROM unsplit_matrix)
    UNPIVOT (value FOR feature IN (COLUMNS(*)))
)
SELECT feature, feature_no, count(value) AS value_count, avg(value) AS mean_value,
    stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM names LEFT JOIN cells USING (feature)
GROUP BY feature, feature_no
