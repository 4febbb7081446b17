WITH calendar AS (
    SELECT k::INT AS month_no, lower(strftime(make_date(2000, k, 1), '%b')) AS month
    FROM range(1, 13) AS months (k)
),
months AS (
    SELECT
        month_no, month, count(label) AS n, count(*) FILTER (label = 1) AS conversions,
        avg(label) AS conversion_rate
    FROM calendar
    LEFT JOIN labelled_train USING (month)
    GROUP BY month_no, month
),
correlation AS (
    SELECT nullif(corr(a, b), 'nan') AS rho, count(*) - 2 AS dof
    FROM (
        SELECT
            rank() OVER volume + count(*) OVER volume AS a,
            rank() OVER rate + count(*) OVER rate AS b
        FROM months
        WHERE n > 0
        WINDOW volume AS (ORDER BY n), rate AS (ORDER BY conversion_rate)
    )
),
-- The angle asin(rho) has the density cos^(dof - 1), which is integrated here numerically.
test AS (
    SELECT
        rho,
        acos(abs(rho)) * sum(pow(sin(acos(abs(rho)) * (k + 0.5) / 200000), dof - 1))
            / (pi() / 2 * sum(pow(sin(pi() / 2 * (k + 0.5) / 200000), dof - 1))) AS p_value
    FROM correlation, range(200000) AS points (k)
    GROUP BY rho
)
SELECT months.*, 100 * n / sum(n) OVER () AS share_pct, rho AS spearman_rho, p_value
FROM months, test
