-- uses: clean_steps
SELECT episode_id, elapsed_s, time_unit, event_time,
    (epoch_ms(event_time) - min(epoch_ms(event_time)) OVER (PARTITION BY episode_id)) / 1000
        AS rebuilt_elapsed_s,
    round(rebuilt_elapsed_s - elapsed_s, 3) AS drift_s
FROM clean_steps
