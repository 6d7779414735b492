SELECT k, round_a, round_b, n_accounts, ari FROM review_agreement
