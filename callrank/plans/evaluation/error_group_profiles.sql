SELECT
    model,
    error_group,
    count(score) AS n,
    avg(age) AS mean_age,
    avg(balance) AS mean_balance,
    avg(campaign) AS mean_campaign,
    avg(pdays) AS mean_pdays,
    avg(previous) AS mean_previous,
    avg(day) AS mean_day,
    avg(score) AS mean_score,
    100 * avg((pdays != -1)::INT) AS pct_previously_contacted
FROM (SELECT DISTINCT model, unnest(['TP', 'FP', 'FN', 'TN']) AS error_group FROM scored_contacts)
LEFT JOIN scored_contacts USING (model, error_group)
GROUP BY model, error_group
