SELECT restatement_id, account_id, segment, distance
FROM usable_changes JOIN nearest_basket USING (spends)
WHERE NOT is_closed
