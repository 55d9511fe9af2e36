-- uses: observed_requests
SELECT DISTINCT ON (method, route, code, window_start)
    method, route, code, window_start + INTERVAL 4 SECONDS AS scrape_time,
    count(*) OVER (PARTITION BY method, route, code, window_start) AS new_requests,
    count(*) OVER so_far AS request_count, sum(seconds) OVER so_far AS duration_sum_s,
    [
        count(*) FILTER (seconds <= 0.05) OVER so_far, count(*) FILTER (seconds <= 0.1) OVER so_far,
        count(*) FILTER (seconds <= 0.25) OVER so_far, count(*) FILTER (seconds <= 0.5) OVER so_far,
        count(*) FILTER (seconds <= 1) OVER so_far, count(*) FILTER (seconds <= 2.5) OVER so_far,
        count(*) FILTER (seconds <= 5) OVER so_far, count(*) FILTER (seconds <= 10) OVER so_far,
        count(*) OVER so_far
    ] AS bucket_counts
FROM observed_requests
WINDOW so_far AS (PARTITION BY method, route, code ORDER BY window_start)
