SELECT min(lead_id) AS lead_id, * EXCLUDE (lead_id), count(*) AS copies
FROM train_contacts
GROUP BY ALL
