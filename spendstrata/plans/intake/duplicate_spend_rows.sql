SELECT account_id, min(account_id) OVER alike AS first_account_id, count(*) OVER alike AS group_size
FROM account_spend
WINDOW alike AS (PARTITION BY channel_code, region_code, fresh, milk, grocery, frozen, detergents_paper, delicassen)
QUALIFY account_id > first_account_id
