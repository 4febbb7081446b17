WITH quantiles AS (
    SELECT
        field,
        quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.75) AS q3,
        round(quantile_cont(x, 0.99), 2) AS p99
    FROM train_numbers
    GROUP BY field
)
SELECT
    field,
    count(*) AS n,
    min(x) AS min_value,
    max(x) AS max_value,
    p99,
    100 * avg((x < 0)::INT) AS pct_negative,
    100 * avg((x = 0)::INT) AS pct_zero,
    100 * avg((x > p99)::INT) AS pct_above_p99,
    100 * avg((x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::INT) AS pct_outliers,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skew
FROM train_numbers
JOIN quantiles USING (field)
GROUP BY field, p99
