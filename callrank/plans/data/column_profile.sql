WITH cells AS (
    SELECT dataset, lead_id, field, 'int' AS dtype, x, x::VARCHAR AS shown FROM numbers
    UNION ALL
    SELECT dataset, lead_id, field, 'string', NULL, category FROM texts
),
datasets AS (
    SELECT * REPLACE (if(dataset = 'train', 'train_raw', dataset) AS dataset) FROM cells
    UNION ALL
    SELECT * REPLACE ('train_clean' AS dataset)
    FROM cells
    WHERE dataset = 'train' AND lead_id IN (SELECT lead_id FROM clean_train)
)
SELECT
    dataset,
    field,
    dtype,
    count(*) AS n_rows,
    count(*) - count(shown) AS n_null,
    count(DISTINCT shown) AS n_unique,
    100 * count(*) FILTER (shown = 'unknown') / count(*) AS pct_unknown,
    min(x) AS min_value,
    max(x) AS max_value,
    avg(x) AS mean_value,
    first(shown ORDER BY frequency DESC, x, shown) AS top_value
FROM (SELECT *, count(shown) OVER (PARTITION BY dataset, field, shown) AS frequency FROM datasets)
GROUP BY dataset, field, dtype
