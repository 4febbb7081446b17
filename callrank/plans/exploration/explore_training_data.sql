SELECT
    count(*) AS n_train,
    count(*) FILTER (label = 1) AS n_pos,
    avg(label) AS pos_rate,
    100 * avg((pdays = -1)::INT) AS pct_pdays_minus1,
    100 * avg((month = 'may')::INT) AS may_share_pct,
    100 * avg((balance < 0)::INT) AS balance_pct_negative,
    100 * avg((balance = 0)::INT) AS balance_pct_zero,
    avg(label) FILTER (pdays = -1) AS conv_never_contacted,
    avg(label) FILTER (pdays != -1) AS conv_contacted_before,
    avg(label) FILTER (pdays != -1 AND poutcome = 'success') AS conv_poutcome_success,
    avg(label) FILTER (month = 'may') AS conv_may,
    avg(label) FILTER (campaign = 1) AS conv_campaign_1,
    avg(label) FILTER (campaign >= 5) AS conv_campaign_ge_5,
    avg(label) FILTER (duration < 60) AS conv_short_calls,
    quantile_cont(balance, 0.99) AS balance_p99,
    quantile_cont(campaign, 0.99) AS campaign_p99,
    median(duration) FILTER (label = 0) AS duration_median_no,
    median(duration) FILTER (label = 1) AS duration_median_yes,
    (sum(label * mean_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * (n_train - n_pos), 0)
        AS duration_auc
FROM (
    SELECT *, (rank() OVER by_length + count(*) OVER by_length) / 2 AS mean_rank
    FROM clean_train
    WINDOW by_length AS (ORDER BY duration)
)
