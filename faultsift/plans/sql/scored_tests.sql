-- The stored test diagnoses that have both a label and a prediction, each once.
SELECT DISTINCT *
FROM past_diagnoses
WHERE split = 'test' AND failure_mode IS NOT NULL AND predicted_mode IS NOT NULL
