WITH spans AS (
    SELECT
        dataset,
        model,
        y,
        min(score) - if(min(score) = max(score), 0.5, 0) AS low,
        max(score) + if(min(score) = max(score), 0.5, 0) AS high
    FROM scores
    WHERE dataset = 'holdout'
    GROUP BY dataset, model, y
)
SELECT
    model,
    y,
    k::INT AS bin_no,
    low + (k - 1) * (high - low) / 40 AS lower_edge,
    low + k * (high - low) / 40 AS upper_edge,
    count(*) FILTER (k = 1 + least(39, floor(40 * (score - low) / (high - low) + 1e-9))) AS n,
    n / ((high - low) / 40) / count(*) AS density
FROM spans
JOIN scores USING (dataset, model, y), range(1, 41) AS bins (k)
GROUP BY model, y, k, low, high
