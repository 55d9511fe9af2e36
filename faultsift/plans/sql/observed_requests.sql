-- Requests under their route or path, without scrapes, in seconds.
SELECT method, coalesce(nullif(route, ''), path) AS route, code, duration_ms / 1000 AS seconds,
    time_bucket(INTERVAL 4 SECONDS, make_timestamp(epoch_us(ts))) AS window_start
FROM http_requests
WHERE coalesce(nullif(http_requests.route, ''), path) != '/metrics'
