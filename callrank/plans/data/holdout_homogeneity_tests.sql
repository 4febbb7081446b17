WITH kept AS (
    SELECT * FROM texts SEMI JOIN features USING (dataset, lead_id)
    WHERE field IN ('month', 'contact', 'poutcome', 'y')
),
observed AS (
    SELECT field, category, side, count(*) FILTER (dataset = side) AS n
    FROM kept, (VALUES ('train'), ('holdout')) AS sides (side)
    GROUP BY field, category, side
),
compared AS (
    SELECT
        *,
        (count(*) OVER (PARTITION BY field) // 2)::INT AS n_levels,
        sum(n) OVER (PARTITION BY field, category) * sum(n) OVER (PARTITION BY field, side)
            / sum(n) OVER (PARTITION BY field) AS expected
    FROM observed
),
statistic AS (
    SELECT
        field,
        n_levels,
        n_levels - 1 AS dof,
        sum(pow(greatest(0, abs(n - expected) - if(n_levels = 2, 0.5, 0)), 2) / expected) AS chi2
    FROM compared
    GROUP BY field, n_levels
)
-- One minus the power series of the lower incomplete gamma function.
SELECT
    statistic.*,
    1 - coalesce(
        sum(exp((dof / 2 + k) * ln(nullif(chi2, 0) / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1))), 0
    ) AS p_value
FROM statistic, range(2000) AS terms (k)
GROUP BY ALL
