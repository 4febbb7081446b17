WITH ranges (field, low, high) AS (
    VALUES
        ('age', 18, 100), ('balance', -20000, 200000), ('day', 1, 31), ('campaign', 1, 100),
        ('pdays', -1, 999), ('previous', 0, 300)
),
findings (dataset, field, rule, lead_id, example) AS (
    SELECT * FROM invalid_cells
    UNION ALL
    SELECT dataset, field, 'range', lead_id, NULL
    FROM numbers JOIN ranges USING (field)
    WHERE x NOT BETWEEN low AND high
    UNION ALL
    SELECT dataset, 'pdays', 'consistency', lead_id, NULL
    FROM contacts
    WHERE pdays = -1 AND previous > 0
)
SELECT
    dataset, field, rule, count(*) AS n_rows, min(lead_id) AS first_lead_id,
    list_sort(list_distinct(list(example)))[:5] AS examples
FROM findings
GROUP BY dataset, field, rule
