SELECT
    model,
    lead_id,
    score,
    place AS lead_rank,
    20 * score - 1 AS expected_value,
    score >= 0.05 AS above_break_even,
    sum(label) OVER so_far::BIGINT AS cum_conversions,
    sum(score) OVER so_far AS expected_conversions,
    20 * expected_conversions - place AS expected_profit
FROM ranked_scores
WHERE dataset = 'train'
WINDOW so_far AS (PARTITION BY model ORDER BY place)
