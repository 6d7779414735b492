SELECT count(*) AS n_accounts,
       (coalesce(sum(('0x' || sha256(account_id || '|' || array_to_string(spends, '|'))[:15])::BIGINT), 0)
        % (1::HUGEINT << 60))::BIGINT AS fingerprint
FROM valid
