WITH quartiles AS (
    SELECT
        field,
        y,
        quantile_cont(x, 0.25) AS q1,
        quantile_cont(x, 0.5) AS q2,
        quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low,
        q3 + 1.5 * (q3 - q1) AS high
    FROM labelled_numbers
    WHERE field IN ('balance', 'campaign')
    GROUP BY field, y
)
SELECT
    field, y, count(*) AS n, q1, q2, q3,
    least(q1, min(x) FILTER (x >= low)) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= high)) AS whisker_high,
    count(*) FILTER (x < low) AS n_below,
    count(*) FILTER (x > high) AS n_above
FROM labelled_numbers
JOIN quartiles USING (field, y)
GROUP BY field, y, q1, q2, q3
