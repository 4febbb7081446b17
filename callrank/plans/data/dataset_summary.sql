WITH nulls AS (
    SELECT dataset, lead_id, count(*) AS cells
    FROM (
        SELECT dataset, lead_id FROM numbers WHERE x IS NULL
        UNION ALL
        SELECT dataset, lead_id FROM texts WHERE category IS NULL
    )
    GROUP BY dataset, lead_id
),
datasets AS (
    SELECT 'train_raw' AS title, dataset, lead_id, y, fields, in_holdout AS shared FROM train
    UNION ALL
    SELECT 'train_clean', dataset, lead_id, y, fields, false FROM clean_train
    UNION ALL
    SELECT
        'holdout', dataset, lead_id, y, fields,
        EXISTS (FROM train t WHERE t.fields IS NOT DISTINCT FROM h.fields)
    FROM holdout h
)
SELECT
    title AS dataset,
    count(*) AS n_rows,
    count(*) FILTER (y = 'yes') AS positives,
    count(*) FILTER (y = 'no') AS negatives,
    100 * positives / n_rows AS positive_rate_pct,
    n_rows - count(DISTINCT fields) AS exact_duplicates,
    coalesce(sum(cells), 0)::BIGINT AS null_cells,
    count(*) FILTER (shared) AS overlap_rows
FROM datasets
LEFT JOIN nulls USING (dataset, lead_id)
GROUP BY title
