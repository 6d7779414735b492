SELECT k, segment,
       replace(replace(majority_channel || ' ' || top_titles[1] || '/' || top_titles[2] || ' Buyers',
                       'Horeca Frozen/Fresh', 'Horeca Fresh/Frozen'),
               'Retail Milk/Grocery', 'Retail Grocery/Milk') AS segment_name,
       n_accounts, top_features[1] AS first_feature, top_features[2] AS second_feature, majority_channel, majority_pct,
       total AS total_mean_spend,
       if(total = max(total) OVER (PARTITION BY k), 'higher-total-spend', 'lower-total-spend') AS spend_level
FROM segment_traits
