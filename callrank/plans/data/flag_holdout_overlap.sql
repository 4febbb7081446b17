SELECT lead_id, in_holdout FROM train
