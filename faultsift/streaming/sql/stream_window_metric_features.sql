-- uses: step_features
SELECT * EXCLUDE (whole_episode, failure_mode) FROM step_features WHERE cycle_start IS NOT NULL
