SELECT *, 'kept' AS change_kind, NULL::BIGINT AS restatement_id
FROM account_spend ANTI JOIN latest_changes USING (account_id)
UNION ALL
SELECT account_id, channel_code, region_code, fresh, milk, grocery, frozen, detergents_paper, delicassen,
       if(account_id IN (SELECT account_id FROM account_spend), 'updated', 'inserted'), restatement_id
FROM latest_changes
WHERE NOT is_closed
