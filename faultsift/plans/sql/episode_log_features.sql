-- uses: episode_log_tallies
SELECT * EXCLUDE (error_count, warning_count) FROM episode_log_tallies
