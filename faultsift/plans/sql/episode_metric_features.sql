-- uses: metric_features_upsert
SELECT * EXCLUDE (step_count) FROM metric_features_upsert
