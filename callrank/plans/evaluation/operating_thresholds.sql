SELECT
    model, criterion, threshold, contacted_pct, "precision", recall, f1,
    (20 * tp - contacted)::DOUBLE AS profit,
    0.05::DOUBLE AS theoretical_threshold,
    (20 * (tp + fn) - size)::DOUBLE AS profit_contact_all
FROM threshold_outcomes, (VALUES ('profit'), ('f1')) AS criteria (criterion)
QUALIFY 1 = row_number() OVER (
    PARTITION BY model, criterion ORDER BY if(criterion = 'f1', f1, profit) DESC, threshold
)
