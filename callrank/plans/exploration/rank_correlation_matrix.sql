SELECT field_a, field_b, count(*) AS n, nullif(corr(rank_a, rank_b), 'NaN'::DOUBLE) AS rho
FROM (
    SELECT
        a.field AS field_a,
        b.field AS field_b,
        rank() OVER by_a + count(*) OVER by_a AS rank_a,
        rank() OVER by_b + count(*) OVER by_b AS rank_b
    FROM train_numbers a
    JOIN train_numbers b USING (lead_id)
    WINDOW
        by_a AS (PARTITION BY a.field, b.field ORDER BY a.x),
        by_b AS (PARTITION BY a.field, b.field ORDER BY b.x)
)
GROUP BY field_a, field_b
