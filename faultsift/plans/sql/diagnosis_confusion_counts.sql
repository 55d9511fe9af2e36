-- uses: scored_tests
WITH classes AS (SELECT DISTINCT model, failure_mode AS label FROM scored_tests)
SELECT model, truth.label AS true_mode, guess.label AS predicted_mode, (
    SELECT count(*) FROM scored_tests scored
    WHERE scored.model = truth.model AND failure_mode = truth.label
        AND scored.predicted_mode = guess.label
) AS episodes
FROM classes truth JOIN classes guess USING (model)
