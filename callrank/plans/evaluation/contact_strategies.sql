WITH strategies (strategy, pct) AS (
    VALUES
        ('top_10', 10), ('top_20', 20), ('top_30', 30), ('threshold', NULL), ('everyone', 100),
        ('no_one', 0)
)
SELECT
    model,
    strategy,
    count(*) FILTER (is_called) AS contacted,
    count(*) FILTER (is_called AND label = 1) AS conversions,
    coalesce(pct, 100 * contacted / size) AS contacted_pct,
    100 * conversions / nullif(won, 0) AS gain_pct,
    100 * conversions / nullif(contacted, 0) AS precision_pct,
    conversions / nullif(contacted, 0) / nullif(won / size, 0) AS lift,
    (20 * conversions - contacted)::DOUBLE AS profit,
    profit - (20 * won - size) AS profit_vs_all
FROM (
    SELECT *, coalesce(place <= ceil(pct * size / 100), score >= 0.05) AS is_called
    FROM ranked_scores, strategies
    WHERE dataset = 'holdout'
)
GROUP BY model, strategy, pct, size, won
