WITH continuous AS (
    SELECT
        dataset,
        lead_id,
        unnest(range(1, 8)) AS feature,
        unnest([
            age, balance_log, campaign_w, coalesce(pdays_clean, -1), previous_w, day_sin, day_cos
        ]) AS x
    FROM features
),
sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs, count(*) AS n
    FROM continuous
    WHERE dataset = 'train'
    GROUP BY feature
),
edges AS (
    SELECT
        feature,
        j,
        CASE
            WHEN j = 0 THEN xs[1]
            WHEN j = 5 THEN xs[n]
            WHEN j * n % 5 = 0 THEN (xs[j * n // 5] + xs[j * n // 5 + 1]) / 2
            ELSE xs[j * n // 5 + 1]
        END AS edge
    FROM sorted, range(6) AS steps (j)
),
inner_edges AS (
    SELECT feature, list(edge ORDER BY j)[2:-2] AS cuts
    FROM (
        SELECT * FROM edges
        QUALIFY j = 0 OR edge - lag(edge) OVER (PARTITION BY feature ORDER BY j) > 1e-8
    )
    GROUP BY feature
),
binned AS (
    SELECT
        dataset, lead_id,
        list(len([cut FOR cut IN cuts IF cut <= x + 1e-9])::INT ORDER BY feature) AS bins
    FROM continuous
    JOIN inner_edges USING (feature)
    GROUP BY dataset, lead_id
)
SELECT
    dataset, lead_id, bins[1] AS age_bin, bins[2] AS balance_log_bin, bins[3] AS campaign_w_bin,
    bins[4] AS pdays_clean_bin, bins[5] AS previous_w_bin, bins[6] AS day_sin_bin,
    bins[7] AS day_cos_bin
FROM binned
