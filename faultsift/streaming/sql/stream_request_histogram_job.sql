-- uses: observed_requests
SELECT method, route, code, le, count(*) FILTER (seconds <= le::DOUBLE) AS bucket_count,
    count(*) AS request_count, sum(seconds) AS duration_sum_s
FROM (
    SELECT *, unnest(['0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10', '+Inf']) AS le
    FROM observed_requests
)
GROUP BY ALL
