-- uses: clean_steps
SELECT * EXCLUDE (time_unit, event_time) FROM clean_steps
