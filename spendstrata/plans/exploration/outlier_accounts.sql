SELECT account_id, feature, spend, if(spend > upper_bound, 'high', 'low') AS side,
       if(spend > upper_bound, upper_bound, lower_bound) AS fence,
       count(*) OVER (PARTITION BY account_id)::INT AS n_outlying_features
FROM valid_spend JOIN fences USING (feature)
WHERE spend < lower_bound OR spend > upper_bound
