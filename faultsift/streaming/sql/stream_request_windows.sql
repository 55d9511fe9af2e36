-- uses: observed_requests
SELECT window_start, method, route, code, len(durations) AS request_count,
    list_sum(durations) AS duration_sum_s,
    list_transform(
        [0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, 'Infinity'::DOUBLE],
        lambda bound: len(list_filter(durations, lambda seconds: seconds <= bound))
    ) AS bucket_counts
FROM (SELECT * EXCLUDE (seconds), list(seconds) AS durations FROM observed_requests GROUP BY ALL)
