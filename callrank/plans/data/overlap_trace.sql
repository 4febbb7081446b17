SELECT h.lead_id AS holdout_lead_id, t.lead_id AS train_lead_id, train_position
FROM (SELECT *, row_number() OVER (ORDER BY lead_id) - 1 AS train_position FROM train) t
JOIN holdout h ON h.fields IS NOT DISTINCT FROM t.fields
