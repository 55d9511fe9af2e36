-- uses: cycle_feature_backfill
SELECT * EXCLUDE (step_count) FROM cycle_feature_backfill
