SELECT
    model,
    vc_ratio,
    threshold,
    100 * avg((score >= threshold)::INT) AS contacted_pct,
    100 * avg((score >= threshold)::INT) FILTER (label = 1) AS gain_pct,
    sum(if(score >= threshold, vc_ratio * label - 1, 0))::DOUBLE AS profit_model,
    sum(vc_ratio * label - 1)::DOUBLE AS profit_contact_all,
    profit_model - profit_contact_all AS profit_vs_all,
    100 * profit_vs_all / nullif(abs(profit_contact_all), 0) AS profit_vs_all_pct
FROM best_by_ratio
JOIN scores USING (model)
WHERE dataset = 'holdout'
GROUP BY model, vc_ratio, threshold
