SELECT
    dataset,
    model,
    decile,
    count(*) AS n,
    sum(label)::BIGINT AS conversions,
    avg(label) AS conversion_rate,
    avg(label) / nullif(won / size, 0) AS lift,
    min(score) AS score_min,
    max(score) AS score_max,
    max(place) AS cum_n,
    sum(sum(label)) OVER (PARTITION BY dataset, model ORDER BY decile)::BIGINT AS cum_conversions,
    100 * cum_n / size AS cum_contacted_pct,
    100 * cum_conversions / nullif(won, 0) AS cum_gain_pct,
    cum_conversions / cum_n / nullif(won / size, 0) AS cum_lift
FROM (
    SELECT *, ntile(10) OVER (PARTITION BY dataset, model ORDER BY place)::INT AS decile
    FROM ranked_scores
)
GROUP BY dataset, model, decile, size, won
