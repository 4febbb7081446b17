WITH per_dataset AS (
    SELECT
        dataset,
        (dataset = 'holdout')::INT AS second,
        count(*) AS n,
        count(*) FILTER (is_valid) AS kept,
        count(DISTINCT fields) FILTER (is_valid) AS different
    FROM contacts
    GROUP BY dataset
),
steps (step_no, step, dataset, rows_before, rows_after, found) AS (
    SELECT 1 + second, 'load', dataset, n, kept, n - kept FROM per_dataset
    UNION ALL
    SELECT 3 + second, 'check_exact_duplicates', dataset, kept, kept, kept - different
    FROM per_dataset
    UNION ALL
    SELECT
        5, 'check_nulls', 'both', count(*), count(*),
        (SELECT count(*) FROM numbers WHERE x IS NULL)
            + (SELECT count(*) FROM texts WHERE category IS NULL)
    FROM contacts
    WHERE is_valid
    UNION ALL
    SELECT
        6, 'remove_overlap', 'train', count(*), count(*) FILTER (NOT in_holdout),
        count(*) FILTER (in_holdout)
    FROM train
    WHERE is_valid
    UNION ALL
    SELECT 7, 'save_processed', 'train', count(*), count(*), count(*) FILTER (label = 1)
    FROM clean_train
    UNION ALL
    SELECT 8, 'save_processed', 'holdout', count(*), count(*), count(*) FILTER (label = 1)
    FROM valid_holdout
)
SELECT
    step_no, step, dataset, rows_before, rows_after, rows_before - rows_after AS rows_removed, found
FROM steps
