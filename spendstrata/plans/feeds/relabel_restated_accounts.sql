SELECT latest.account_id, earlier.segment AS old_segment, later.segment AS new_segment,
       CASE WHEN old_segment IS NULL THEN 'added' WHEN new_segment IS NULL THEN 'removed'
            WHEN old_segment <> new_segment THEN 'moved' ELSE 'same' END AS change_kind
FROM (SELECT account_id, if(is_closed, NULL, spends) AS spends FROM latest_changes) latest
LEFT JOIN nearest_basket later USING (spends)
LEFT JOIN (SELECT account_id, segment FROM valid JOIN nearest_basket USING (spends)) earlier USING (account_id)
WHERE old_segment IS NOT NULL OR new_segment IS NOT NULL
