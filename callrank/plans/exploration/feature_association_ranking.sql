WITH deciles AS (
    SELECT field, quantile_cont(x, [k / 10 FOR k IN range(11)]) AS quantiles
    FROM train_numbers
    WHERE is_valid
    GROUP BY field
),
merged AS (SELECT field, list_distinct([round(q, 1) FOR q IN quantiles]) AS edges FROM deciles),
binned AS (
    SELECT
        field, 'numeric' AS kind, label,
        greatest(1, len([edge FOR edge IN edges IF edge < x]))::VARCHAR AS bin
    FROM train_numbers
    JOIN merged USING (field)
    WHERE is_valid
    UNION ALL
    SELECT field, 'categorical', label, category
    FROM texts
    WHERE dataset = 'train' AND is_valid AND field != 'y'
),
cells AS (
    SELECT
        field, kind, bin, label,
        count(*) AS seen,
        sum(count(*)) OVER (PARTITION BY field, bin)
            * sum(count(*)) OVER (PARTITION BY field, label)
            / sum(count(*)) OVER (PARTITION BY field) AS expected
    FROM binned
    GROUP BY field, kind, bin, label
),
crossed AS (
    SELECT
        field,
        kind,
        sum(seen) AS n,
        count(DISTINCT bin) AS r,
        count(DISTINCT label) AS k,
        sum(seen * ln(seen / expected)) / n AS mutual_info,
        greatest(0, sum(seen * seen / expected) / n - 1 - (r - 1) * (k - 1) / (n - 1)) AS a,
        least(r - 1 - pow(r - 1, 2) / (n - 1), k - 1 - pow(k - 1, 2) / (n - 1)) AS b
    FROM cells
    GROUP BY field, kind
)
SELECT
    field,
    kind,
    mutual_info,
    if(n > 1 AND b > 0, sqrt(a / b), 0) AS cramers_v,
    row_number() OVER (ORDER BY round(mutual_info, 9) DESC, field)::INT AS info_rank,
    field = 'duration' AS is_leakage
FROM crossed
