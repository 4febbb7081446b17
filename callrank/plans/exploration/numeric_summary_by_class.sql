SELECT
    field,
    y,
    count(*) AS n,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    quantile_cont(x, 0.99) AS p99,
    max(x) AS max_value
FROM labelled_numbers
GROUP BY field, y
