-- Views of the input tables that the statements beside the jobs share.
WITH contacts AS (
    SELECT
        *,
        CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
        struct_pack(
            age, job, marital, education, default_flag, balance, housing, loan, contact, day,
            month, duration, campaign, pdays, previous, poutcome, y
        ) AS fields,
        coalesce(
            age::BIGINT + balance + day + duration + campaign + pdays + previous IS NOT NULL
            AND job IN (
                'admin.', 'blue-collar', 'entrepreneur', 'housemaid', 'management', 'retired',
                'self-employed', 'services', 'student', 'technician', 'unemployed', 'unknown'
            )
            AND marital IN ('divorced', 'married', 'single')
            AND education IN ('primary', 'secondary', 'tertiary', 'unknown')
            AND default_flag IN ('no', 'yes')
            AND housing IN ('no', 'yes')
            AND loan IN ('no', 'yes')
            AND contact IN ('cellular', 'telephone', 'unknown')
            AND month IN (
                'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'
            )
            AND poutcome IN ('failure', 'other', 'success', 'unknown')
            AND y IN ('no', 'yes'),
            false
        ) AS is_valid
    FROM (
        SELECT 'train' AS dataset, * FROM train_contacts
        UNION ALL
        SELECT 'holdout', * FROM holdout_contacts
    )
),
holdout AS (SELECT * FROM contacts WHERE dataset = 'holdout'),
train AS (
    SELECT *, EXISTS (FROM holdout h WHERE h.fields IS NOT DISTINCT FROM c.fields) AS in_holdout
    FROM contacts c
    WHERE dataset = 'train'
),
clean_train AS (SELECT * EXCLUDE (in_holdout) FROM train WHERE is_valid AND NOT in_holdout),
valid_holdout AS (SELECT * FROM holdout WHERE is_valid),
labelled_train AS (SELECT * FROM train WHERE label IS NOT NULL),
numbers AS (
    SELECT
        dataset, lead_id, y, label, is_valid,
        unnest(['age', 'balance', 'day', 'duration', 'campaign', 'pdays', 'previous']) AS field,
        unnest([age, balance, day, duration, campaign, pdays, previous]) AS x
    FROM contacts
),
texts AS (
    SELECT
        dataset, lead_id, label, is_valid,
        unnest([
            'job', 'marital', 'education', 'default_flag', 'housing', 'loan', 'contact', 'month',
            'poutcome', 'y'
        ]) AS field,
        unnest([
            job, marital, education, default_flag, housing, loan, contact, month, poutcome, y
        ]) AS category
    FROM contacts
),
levels (field, allowed) AS (
    VALUES
        ('job', [
            'admin.', 'blue-collar', 'entrepreneur', 'housemaid', 'management', 'retired',
            'self-employed', 'services', 'student', 'technician', 'unemployed', 'unknown'
        ]),
        ('marital', ['divorced', 'married', 'single']),
        ('education', ['primary', 'secondary', 'tertiary', 'unknown']),
        ('default_flag', ['no', 'yes']),
        ('housing', ['no', 'yes']),
        ('loan', ['no', 'yes']),
        ('contact', ['cellular', 'telephone', 'unknown']),
        ('month', [
            'jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'
        ]),
        ('poutcome', ['failure', 'other', 'success', 'unknown']),
        ('y', ['no', 'yes'])
),
invalid_cells (dataset, field, rule, lead_id, example) AS (
    SELECT dataset, field, 'level', lead_id, category
    FROM texts JOIN levels USING (field)
    WHERE NOT list_contains(allowed, category)
    UNION ALL
    SELECT dataset, field, 'missing', lead_id, NULL FROM texts WHERE category IS NULL
    UNION ALL
    SELECT dataset, field, 'missing', lead_id, NULL FROM numbers WHERE x IS NULL
),
train_numbers AS (SELECT * FROM numbers WHERE dataset = 'train' AND x IS NOT NULL),
labelled_numbers AS (SELECT * FROM train_numbers WHERE label IS NOT NULL),
contact_groups AS (
    SELECT
        dataset,
        lead_id,
        CASE
            WHEN age < 0 THEN 'nan' WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
            WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
            WHEN age >= 65 THEN '65+'
        END AS age_group,
        CASE
            WHEN month IN ('dec', 'jan', 'feb') THEN 'winter'
            WHEN month IN ('mar', 'apr', 'may') THEN 'spring'
            WHEN month IN ('jun', 'jul', 'aug') THEN 'summer'
            WHEN month IN ('sep', 'oct', 'nov') THEN 'autumn'
        END AS season
    FROM contacts
),
features AS (
    SELECT
        dataset,
        lead_id,
        label,
        age::DOUBLE AS age,
        sign(balance) * ln(1 + abs(balance::DOUBLE)) AS balance_log,
        (balance < 0)::INT AS balance_negative,
        (balance = 0)::INT AS balance_zero,
        least(campaign, (SELECT quantile_cont(campaign, 0.99) FROM clean_train)) AS campaign_w,
        nullif(pdays, -1)::DOUBLE AS pdays_clean,
        (pdays != -1)::INT AS previously_contacted,
        least(previous, (SELECT quantile_cont(previous, 0.99) FROM clean_train)) AS previous_w,
        sin(2 * pi() * day / 31) AS day_sin,
        cos(2 * pi() * day / 31) AS day_cos,
        (contact != 'unknown')::INT AS contact_known,
        (poutcome = 'success')::INT AS prev_campaign_success,
        (housing = 'yes')::INT + (loan = 'yes')::INT + (default_flag = 'yes')::INT
            AS n_credit_products,
        job, marital, education, default_flag, housing, loan, contact, month, poutcome,
        age_group, season
    FROM (SELECT * FROM clean_train UNION ALL SELECT * FROM valid_holdout)
    JOIN contact_groups USING (dataset, lead_id)
),
scores AS (
    SELECT DISTINCT dataset, model, lead_id, score, y, (y = 'yes')::INT AS label
    FROM (
        SELECT 'train' AS dataset, * FROM train_scores
        UNION ALL
        SELECT 'holdout', * FROM holdout_scores
    )
    WHERE score BETWEEN 0 AND 1 AND y IN ('yes', 'no')
),
ranked_scores AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY dataset, model ORDER BY score DESC, lead_id) AS place,
        count(*) OVER (PARTITION BY dataset, model) AS size,
        sum(label) OVER (PARTITION BY dataset, model)::BIGINT AS won
    FROM scores
),
scored_contacts AS (
    SELECT
        s.model, s.score, s.label, h.* EXCLUDE (label),
        CASE
            WHEN score >= 0.05 THEN if(s.label = 1, 'TP', 'FP') ELSE if(s.label = 1, 'FN', 'TN')
        END AS error_group
    FROM scores s
    JOIN valid_holdout h ON h.dataset = s.dataset AND h.lead_id = s.lead_id
),
threshold_grid AS (
    SELECT model, 50 * k / 10000 AS threshold
    FROM scores, range(1, 191) AS steps (k)
    WHERE dataset = 'train'
    UNION
    SELECT model, round_even(round(10000 * q, 7), 0) / 10000
    FROM (
        SELECT model, unnest(quantile_cont(score, [k / 100 FOR k IN range(1, 100)])) AS q
        FROM scores
        WHERE dataset = 'train'
        GROUP BY model
    )
),
threshold_outcomes AS (
    SELECT
        *,
        tp + fp AS contacted,
        100 * (tp + fp) / size AS contacted_pct,
        if(tp = 0, 0, tp / (tp + fp)) AS "precision",
        tp / nullif(tp + fn, 0) AS recall,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (
        SELECT
            model,
            threshold,
            count(*) AS size,
            count(*) FILTER (score >= threshold AND label = 1) AS tp,
            count(*) FILTER (score >= threshold AND label = 0) AS fp,
            count(*) FILTER (score < threshold AND label = 1) AS fn
        FROM threshold_grid
        JOIN scores USING (model)
        WHERE dataset = 'train'
        GROUP BY model, threshold
    )
),
best_by_ratio AS (
    SELECT *
    FROM threshold_outcomes, (VALUES (5), (10), (20), (50)) AS ratios (vc_ratio)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model, vc_ratio ORDER BY vc_ratio * tp - contacted DESC, threshold
    )
)
