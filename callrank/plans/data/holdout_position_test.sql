WITH placed AS (
    SELECT
        in_holdout,
        (row_number() OVER (ORDER BY lead_id) - 1) / nullif(count(*) OVER () - 1, 0) AS x
    FROM train
),
shared AS (
    SELECT x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS m
    FROM placed
    WHERE in_holdout
),
statistic AS (
    SELECT
        (SELECT count(*) FROM train) AS n_rows,
        count(*) AS n_overlap,
        avg(x) AS mean_position,
        max(greatest(i / m - x, x - (i - 1) / m)) AS ks_statistic
    FROM shared
)
SELECT
    statistic.*,
    2 * sum(pow(-1, k - 1) * exp(-2 * k * k * n_overlap * pow(ks_statistic, 2))) AS p_value
FROM statistic, range(1, 2000) AS terms (k)
GROUP BY ALL
