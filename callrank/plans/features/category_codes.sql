WITH categories AS (
    SELECT dataset, lead_id, field, category FROM texts
    UNION ALL
    SELECT dataset, lead_id, unnest(['age_group', 'season']), unnest([age_group, season])
    FROM contact_groups
),
dictionary AS (
    SELECT *, (row_number() OVER (PARTITION BY field ORDER BY category) - 1)::INT AS code
    FROM (
        SELECT DISTINCT field, category
        FROM categories SEMI JOIN clean_train USING (dataset, lead_id)
    )
)
SELECT
    dataset,
    lead_id,
    max(code) FILTER (field = 'job') AS job_code,
    max(code) FILTER (field = 'marital') AS marital_code,
    max(code) FILTER (field = 'education') AS education_code,
    max(code) FILTER (field = 'default_flag') AS default_flag_code,
    max(code) FILTER (field = 'housing') AS housing_code,
    max(code) FILTER (field = 'loan') AS loan_code,
    max(code) FILTER (field = 'contact') AS contact_code,
    max(code) FILTER (field = 'month') AS month_code,
    max(code) FILTER (field = 'poutcome') AS poutcome_code,
    max(code) FILTER (field = 'age_group') AS age_group_code,
    max(code) FILTER (field = 'season') AS season_code,
    coalesce(max(pdays), -1) AS pdays_filled
FROM categories
LEFT JOIN dictionary USING (field, category)
JOIN contacts USING (dataset, lead_id)
GROUP BY dataset, lead_id
