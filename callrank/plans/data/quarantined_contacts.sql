SELECT dataset, lead_id, list_sort(list(rule || ':' || field)) AS reasons
FROM invalid_cells
GROUP BY dataset, lead_id
