WITH dealt AS (
    SELECT *, (row_number() OVER (PARTITION BY y ORDER BY lead_id) - 1) % 5 AS own_fold
    FROM train
    WHERE is_valid
),
sides AS (
    SELECT *, quantile_cont(campaign, 0.99) OVER (PARTITION BY fold) AS cap
    FROM dealt
    RIGHT JOIN range(5) AS folds (fold) ON own_fold != fold
)
SELECT
    fold::INT AS fold,
    count(label) AS n_train,
    (SELECT count(*) FROM dealt) - count(label) AS n_valid,
    avg(label) AS rate_train,
    (SELECT avg(label) FROM dealt WHERE own_fold = sides.fold) AS rate_valid,
    count(*) / nullif(2 * sum(1 - label), 0) AS weight_no,
    count(*) / nullif(2 * sum(label), 0) AS weight_yes,
    sum(1 - label) / nullif(sum(label), 0) AS pos_weight,
    max(cap) AS campaign_cap,
    quantile_cont(previous, 0.99) AS previous_cap,
    median(nullif(pdays, -1)) AS pdays_median,
    avg(least(campaign, cap)) AS campaign_mean,
    stddev_pop(least(campaign, cap)) AS campaign_std
FROM sides
GROUP BY sides.fold
