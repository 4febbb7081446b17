SELECT
    time_bucket(INTERVAL 3 DAY, called_at, TIMESTAMP '1970-01-01')::DATE AS window_start,
    count(*) AS n,
    count(*) FILTER (y IN ('yes', 'no')) AS n_labelled,
    count(*) FILTER (y = 'yes') AS conversions,
    conversions / nullif(n_labelled, 0) AS conversion_rate,
    100 * count(*) FILTER (contact = 'unknown') / n AS pct_contact_unknown,
    100 * count(*) FILTER (poutcome = 'unknown') / n AS pct_poutcome_unknown
FROM (SELECT DISTINCT * FROM call_events WHERE called_at IS NOT NULL)
GROUP BY window_start
