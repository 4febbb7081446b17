SELECT
    field,
    category IS NOT DISTINCT FROM 'unknown' AS is_unknown,
    count(*) AS n,
    sum(label)::BIGINT AS conversions,
    avg(label) AS conversion_rate
FROM texts
WHERE dataset = 'train'
    AND label IS NOT NULL
    AND field IN ('job', 'education', 'contact', 'poutcome')
GROUP BY ALL
