WITH sorted AS (
    SELECT dataset, model, list(score ORDER BY score) AS xs, count(*) - 1 AS steps
    FROM scores
    GROUP BY dataset, model
),
-- No score lies between an interpolated edge and the score below it, which can stand in for it.
edges AS (
    SELECT dataset, model, [xs[k * steps // 10 + 1] FOR k IN range(1, 10)] AS lows FROM sorted
)
SELECT
    dataset,
    model,
    (1 + len([low FOR low IN lows IF low < score]))::INT AS bin_no,
    count(*) AS n,
    avg(score) AS mean_score,
    avg(label) AS conversion_rate
FROM scores
JOIN edges USING (dataset, model)
GROUP BY dataset, model, bin_no
