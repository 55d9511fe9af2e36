WITH arrivals AS (
    SELECT ingest_seq, epoch_us(ts) AS own, max(epoch_us(ts)) OVER (
        ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest
    FROM http_requests
)
SELECT ingest_seq, make_timestamp(own) AS ts, make_timestamp(newest) AS newest_ts,
    (newest - own) / 1000000 AS late_s
FROM arrivals
WHERE newest - own > 4000000
