WITH filled AS (
    SELECT
        dataset, lead_id, age, balance_log, balance_negative, balance_zero, campaign_w,
        coalesce(pdays_clean, median(pdays_clean) FILTER (dataset = 'train') OVER (), 0)
            AS pdays_clean,
        previously_contacted, previous_w, day_sin, day_cos, contact_known, prev_campaign_success,
        n_credit_products
    FROM features
),
scaled AS (
    SELECT
        dataset,
        lead_id,
        (
            COLUMNS(* EXCLUDE (dataset, lead_id))
            - avg(COLUMNS(* EXCLUDE (dataset, lead_id))) FILTER (dataset = 'train') OVER ()
        ) / coalesce(nullif(
            stddev_pop(COLUMNS(* EXCLUDE (dataset, lead_id))) FILTER (dataset = 'train') OVER (), 0
        ), 1) AS "z_\0"
    FROM filled
),
categories AS (
    SELECT
        dataset,
        lead_id,
        unnest(range(11)) AS feature,
        unnest([
            job, marital, education, default_flag, housing, loan, contact, month, poutcome,
            age_group, season
        ]) AS category
    FROM features
),
slots AS (
    SELECT feature, category, (row_number() OVER (ORDER BY feature, category) - 1)::INT AS slot
    FROM (SELECT DISTINCT feature, category FROM categories WHERE dataset = 'train')
),
hot AS (
    SELECT dataset, lead_id, list_sort(list_distinct(list(slot))) AS hot_slots
    FROM categories
    LEFT JOIN slots USING (feature, category)
    GROUP BY dataset, lead_id
)
SELECT scaled.*, (SELECT count(*)::INT FROM slots) AS n_slots, hot_slots
FROM scaled
JOIN hot USING (dataset, lead_id)
