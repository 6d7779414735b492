SELECT account_id, channel_code, region_code, fresh, milk, grocery, frozen, detergents_paper, delicassen
FROM account_spend
