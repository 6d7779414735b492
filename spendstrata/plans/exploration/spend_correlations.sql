SELECT feature_a, feature_b, r, coalesce(abs(r) >= 0.6, false) AS is_strong FROM correlations WHERE no_a < no_b
