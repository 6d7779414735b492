SELECT feature, feature_no, n_accounts, log_mean, log_std, divisor FROM scaler
