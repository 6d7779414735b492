SELECT k, segment, list_position(top_features, feature)::INT AS feature_rank, feature, tenths / 10 AS mean_spend,
       total AS total_mean_spend, dense_rank() OVER (PARTITION BY k ORDER BY total DESC, segment)::INT AS value_rank,
       total / nullif(min(total) OVER (PARTITION BY k), 0) AS times_lowest
FROM segment_traits JOIN segment_means USING (k, segment)
WHERE list_contains(top_features, feature)
