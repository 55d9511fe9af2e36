-- uses: step_features
SELECT * EXCLUDE (cycle_start, whole_episode) FROM step_features WHERE whole_episode
