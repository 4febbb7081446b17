SELECT
    model,
    vc_ratio,
    1 / vc_ratio AS theoretical_threshold,
    threshold AS best_threshold,
    contacted_pct,
    "precision",
    recall,
    (vc_ratio * tp - contacted)::DOUBLE AS profit_model,
    (vc_ratio * (tp + fn) - size)::DOUBLE AS profit_contact_all,
    profit_model - profit_contact_all AS profit_vs_all
FROM best_by_ratio
