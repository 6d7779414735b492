SELECT k, segment, feature, n_accounts, pct, tenths / 10 AS mean_spend, median_spend FROM segment_means
