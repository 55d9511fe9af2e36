-- The first copy of each step, if it has a key and a label.
-- uses: typed_metrics
SELECT *
FROM typed_metrics
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY episode_id, elapsed_s)
    AND episode_id IS NOT NULL AND elapsed_s IS NOT NULL AND failure_mode IS NOT NULL
