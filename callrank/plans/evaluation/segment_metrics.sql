WITH members AS (
    SELECT
        model, score, label,
        unnest(['job', 'contact', 'age_group']) AS segment_var,
        unnest([job, contact, age_group]) AS segment
    FROM scored_contacts
    JOIN contact_groups USING (dataset, lead_id)
)
SELECT
    model,
    segment_var,
    segment,
    count(*) AS n,
    sum(label)::BIGINT AS conversions,
    avg(label) AS conversion_rate,
    avg(score) AS mean_score,
    CASE WHEN conversions >= 5 AND conversions < n THEN
        (sum(label * mean_rank) - conversions * (conversions + 1) / 2)
            / (conversions * (n - conversions))
    END AS roc_auc,
    CASE WHEN conversions >= 5 AND conversions < n THEN
        avg(rate_from_here) FILTER (label = 1)
    END AS pr_auc,
    avg((score >= 0.05)::INT) FILTER (label = 1) AS recall,
    avg(label) FILTER (score >= 0.05) AS "precision",
    conversions >= 20 AS reliable
FROM (
    SELECT
        *,
        (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        avg(label) OVER falling AS rate_from_here
    FROM members
    WINDOW
        rising AS (PARTITION BY model, segment_var, segment ORDER BY score),
        falling AS (PARTITION BY model, segment_var, segment ORDER BY score DESC)
)
GROUP BY model, segment_var, segment
