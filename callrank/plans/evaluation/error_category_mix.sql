WITH counted AS (
    SELECT
        model,
        field,
        category,
        count(*) FILTER (error_group = 'TP') AS tp,
        count(*) FILTER (error_group = 'FP') AS fp,
        count(*) FILTER (error_group = 'FN') AS fn,
        count(*) FILTER (error_group = 'TN') AS tn
    FROM scored_contacts
    JOIN texts USING (dataset, lead_id)
    WHERE field NOT IN ('default_flag', 'y')
    GROUP BY model, field, category
)
SELECT
    model,
    field,
    category,
    100 * tp / nullif(sum(tp) OVER whole, 0) AS pct_tp,
    100 * fp / nullif(sum(fp) OVER whole, 0) AS pct_fp,
    100 * fn / nullif(sum(fn) OVER whole, 0) AS pct_fn,
    100 * tn / nullif(sum(tn) OVER whole, 0) AS pct_tn
FROM counted
WINDOW whole AS (PARTITION BY model, field)
