-- uses: scored_tests
WITH truths AS (
    SELECT model, failure_mode AS label, count(*) AS actual,
        count(*) FILTER (failure_mode = predicted_mode) AS hits
    FROM scored_tests GROUP BY ALL
), predictions AS (
    SELECT model, predicted_mode AS label, count(*) AS named FROM scored_tests GROUP BY ALL
), classes AS (
    SELECT model, label, hits, coalesce(actual, 0) AS support,
        coalesce(hits / named, 0) AS p, coalesce(hits / actual, 0) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM truths FULL JOIN predictions USING (model, label)
)
SELECT model, 'class' AS kind, label,
    p AS precision_score, r AS recall_score, f AS f1_score, support
FROM classes
UNION ALL
SELECT model, 'macro', '', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY model
UNION ALL
SELECT model, 'weighted', '', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model
UNION ALL
SELECT model, 'accuracy', '', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY model
