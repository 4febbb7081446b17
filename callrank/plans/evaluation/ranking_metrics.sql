SELECT
    dataset,
    model,
    size AS n,
    won AS conversions,
    (sum(label * mean_rank) - won * (won + 1) / 2) / nullif(won * (size - won), 0) AS roc_auc,
    avg(rate_from_here) FILTER (label = 1) AS pr_auc,
    avg(pow(score - label, 2)) AS brier,
    avg(label) FILTER (place <= ceil(10 * size / 100)) / nullif(avg(label), 0) AS lift_10,
    avg(label) FILTER (place <= ceil(20 * size / 100)) / nullif(avg(label), 0) AS lift_20,
    avg(label) FILTER (place <= ceil(30 * size / 100)) / nullif(avg(label), 0) AS lift_30,
    sum(label) FILTER (place <= ceil(10 * size / 100)) / nullif(won, 0) AS gain_10,
    sum(label) FILTER (place <= ceil(20 * size / 100)) / nullif(won, 0) AS gain_20,
    sum(label) FILTER (place <= ceil(30 * size / 100)) / nullif(won, 0) AS gain_30
FROM (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(label) OVER (PARTITION BY dataset, model ORDER BY score DESC) AS rate_from_here
    FROM ranked_scores
    WINDOW rising AS (PARTITION BY dataset, model ORDER BY score)
)
GROUP BY dataset, model, size, won
