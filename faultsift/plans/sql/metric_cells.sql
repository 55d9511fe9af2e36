-- Raw metric rows with missing cells as null.
SELECT
    ingest_seq,
    CASE WHEN COLUMNS(* EXCLUDE (ingest_seq)) NOT IN $MISSING
        THEN COLUMNS(* EXCLUDE (ingest_seq)) END
FROM metric_samples
