WITH sorted AS (
    SELECT model, list(score ORDER BY score) AS xs, count(*) - 1 AS steps
    FROM (SELECT DISTINCT * FROM train_scores WHERE score BETWEEN 0 AND 1)
    GROUP BY model
),
cuts AS (
    SELECT
        model,
        xs[k * steps // 10 + 1] AS low,
        low + coalesce(xs[k * steps // 10 + 2] - low, 0) * (k * steps % 10) / 10 AS cut
    FROM sorted, range(1, 10) AS deciles (k)
)
SELECT
    model,
    lead_id,
    score,
    (10 - count(*) FILTER (cut <= score))::INT AS decile,
    max(cut) FILTER (cut <= score) AS lower_cut
FROM (SELECT DISTINCT * FROM holdout_scores WHERE score BETWEEN 0 AND 1)
JOIN cuts USING (model)
GROUP BY model, lead_id, score
