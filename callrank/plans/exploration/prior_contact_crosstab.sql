WITH signs AS (
    SELECT
        if(pdays = -1, 'yes', 'no') AS a, if(previous = 0, 'yes', 'no') AS b, poutcome AS c, label
    FROM train
    WHERE is_valid
)
SELECT
    coalesce(a, 'all') AS never_contacted,
    coalesce(b, 'all') AS no_previous,
    coalesce(c, 'all') AS poutcome,
    count(*) AS n,
    sum(label)::BIGINT AS conversions,
    avg(label) AS conversion_rate,
    100 * count(*) / (SELECT count(*) FROM signs) AS share_pct
FROM signs
GROUP BY CUBE (a, b, c)
HAVING count(*) > 0
