SELECT model, count(correct) FILTER (split = 'train') AS train_rows,
    count(correct) FILTER (split = 'test') AS test_rows,
    avg(correct) FILTER (split = 'train') AS train_accuracy,
    avg(correct) FILTER (split = 'test') AS test_accuracy,
    count(*) - count(correct) AS unscored_rows
FROM (SELECT DISTINCT *, (failure_mode = predicted_mode)::INT AS correct FROM past_diagnoses)
GROUP BY model
