WITH
features(feature, feature_no, title) AS (
    VALUES ('fresh', 1, 'Fresh'), ('milk', 2, 'Milk'), ('grocery', 3, 'Grocery'), ('frozen', 4, 'Frozen'),
           ('detergents_paper', 5, 'Detergents_Paper'), ('delicassen', 6, 'Delicassen')
),
channels(channel_code, channel_name) AS (VALUES (1, 'Horeca'), (2, 'Retail')),

-- Every cell of the raw table.
raw_cells AS (
    SELECT account_id,
           unnest(['channel_code', 'region_code', 'fresh', 'milk', 'grocery', 'frozen', 'detergents_paper',
                   'delicassen']) AS column_name,
           unnest(range(1, 9)) AS column_no,
           unnest([channel_code, region_code, fresh, milk, grocery, frozen, detergents_paper, delicassen]) AS value
    FROM account_spend
),

-- Accounts without nulls and negative spends, wide and with one row per feature.
valid AS (
    SELECT *, [fresh, milk, grocery, frozen, detergents_paper, delicassen] AS spends
    FROM account_spend
    WHERE account_id NOT IN (SELECT account_id FROM raw_cells WHERE value IS NULL OR (column_no > 2 AND value < 0))
),
valid_spend AS (
    SELECT account_id, channel_code, feature, feature_no, spends[feature_no] AS spend FROM valid, features
),
fences AS (
    SELECT feature, count(*) AS n_accounts, quantile_cont(spend, 0.25) AS q1, quantile_cont(spend, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM valid_spend
    GROUP BY feature
),
correlations AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.feature_no AS no_a, b.feature_no AS no_b,
           CASE WHEN min(a.spend) < max(a.spend) AND min(b.spend) < max(b.spend) THEN corr(a.spend, b.spend) END AS r
    FROM valid_spend a JOIN valid_spend b ON a.account_id = b.account_id AND a.feature <> b.feature
    GROUP BY ALL
),

-- The scaler, and accounts and prototype baskets in its units.
scaler AS (
    SELECT feature, feature_no, count(*) AS n_accounts,
           if(min(spend) = max(spend), ln(1.0 + min(spend)), avg(ln(1.0 + spend))) AS log_mean,
           if(min(spend) = max(spend), 0, stddev_pop(ln(1.0 + spend))) AS log_std,
           if(log_std = 0, 1, log_std) AS divisor
    FROM valid_spend
    GROUP BY feature, feature_no
),
scaler_lists AS (
    SELECT list(log_mean ORDER BY feature_no) AS means, list(divisor ORDER BY feature_no) AS divisors FROM scaler
),
staged_spend AS (
    SELECT account_id, feature, unnest(['raw', 'log', 'scaled']) AS stage,
           unnest([spend, ln(1.0 + spend), (ln(1.0 + spend) - log_mean) / divisor]) AS value
    FROM valid_spend JOIN scaler USING (feature)
),
scaled AS (
    SELECT account_id, [(ln(1.0 + spends[i]) - means[i]) / divisors[i] FOR i IN range(1, 7)] AS z
    FROM valid, scaler_lists
),
baskets AS (
    SELECT k, segment,
           [(ln(1.0 + [fresh, milk, grocery, frozen, detergents_paper, delicassen][i]) - means[i]) / divisors[i]
            FOR i IN range(1, 7)] AS centre
    FROM segment_prototypes, scaler_lists
),

-- The hand-given segmentations and their profiles. Means are in whole tenths.
labels_by_k AS (
    SELECT account_id, unnest([2, 3, 4]) AS k, unnest([segment_k2, segment_k3, segment_k4]) AS segment
    FROM account_segments
),
members AS (SELECT * FROM labels_by_k JOIN valid USING (account_id) WHERE segment IS NOT NULL),
segment_means AS (
    SELECT k, segment, feature, feature_no, title, count(*) AS n_accounts,
           round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY k, feature), 0) / 10 AS pct,
           round_even(10 * sum(spends[feature_no]) / count(*), 0) AS tenths,
           median(spends[feature_no]) AS median_spend
    FROM members, features
    GROUP BY k, segment, feature, feature_no, title
),
segment_traits AS (
    SELECT * FROM (
        SELECT k, segment, n_accounts, pct, sum(tenths) / 10 AS total,
               list(feature ORDER BY tenths DESC, feature_no)[:2] AS top_features,
               list(title ORDER BY tenths DESC, feature_no)[:2] AS top_titles
        FROM segment_means
        GROUP BY k, segment, n_accounts, pct
    ) LEFT JOIN (
        SELECT k, segment, if(2 * count_if(channel_code = 1) >= count(*), 'Horeca', 'Retail') AS majority_channel,
               round_even(1000 * greatest(count_if(channel_code = 1), count_if(channel_code = 2)) / count(*), 0) / 10
                   AS majority_pct
        FROM members JOIN channels USING (channel_code)
        GROUP BY k, segment
    ) USING (k, segment)
),

-- The adjusted Rand index of every two manual sortings, from the pairs of accounts that each keeps together.
review_agreement AS (
    WITH placed AS (SELECT DISTINCT * FROM segment_reviews WHERE pile IS NOT NULL),
    shared AS (
        SELECT k, a.round_no AS round_a, b.round_no AS round_b,
               count(*) OVER (PARTITION BY k, a.round_no, b.round_no, a.pile, b.pile) - 1 AS with_both,
               count(*) OVER (PARTITION BY k, a.round_no, b.round_no, a.pile) - 1 AS with_a,
               count(*) OVER (PARTITION BY k, a.round_no, b.round_no, b.pile) - 1 AS with_b
        FROM placed a JOIN placed b USING (k, account_id)
        WHERE a.round_no < b.round_no
    )
    SELECT k, round_a, round_b, n_accounts,
           if(n_accounts = 1 OR most = chance, 1, (agreed - chance) / (most - chance)) AS ari
    FROM (SELECT k, round_a, round_b, count(*) AS n_accounts, sum(with_both) AS agreed,
                 (sum(with_a) + sum(with_b)) / 2 AS most,
                 sum(with_a) * sum(with_b) / (count(*) * (count(*) - 1)) AS chance
          FROM shared
          GROUP BY k, round_a, round_b)
),

-- The CSV exports: every data line with its values and its outcome.
export_lines AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS line FROM spend_file_lines
),
export_files AS (
    SELECT file_name,
           bool_or(line_no = 1 AND regexp_replace(line, '^\x{FEFF}', '')
                   = 'Channel,Region,Fresh,Milk,Grocery,Frozen,Detergents_Paper,Delicassen') AS header_ok
    FROM export_lines
    GROUP BY file_name
),
judged_lines AS (
    SELECT file_name, line_no, v[1] AS channel_code, v[2] AS region_code, v[3] AS fresh, v[4] AS milk,
           v[5] AS grocery, v[6] AS frozen, v[7] AS detergents_paper, v[8] AS delicassen,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN len(bare) <> 8 OR list_count(v) < len([f FOR f IN bare IF f <> '']) THEN 'malformed'
                WHEN list_count(v) < 8 THEN 'missing'
                WHEN list_min(v[3:]) < 0 THEN 'negative'
                ELSE 'accepted' END AS outcome
    FROM (
        SELECT *, [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN bare] AS v
        FROM (SELECT *, [regexp_replace(trim(f, ' '), '^"(.*)"$', '\1') FOR f IN string_split(line, ',')] AS bare
              FROM export_lines JOIN export_files USING (file_name)
              WHERE line_no > 1 AND line <> '')
    )
),

-- The billing feed.
usable_lines AS (
    SELECT DISTINCT line_id, account_id, feature, amount_cents, invoiced_at, booked_at
    FROM invoice_lines JOIN features ON lower(trim(category, ' ')) = feature
    WHERE account_id IS NOT NULL AND amount_cents IS NOT NULL AND invoiced_at IS NOT NULL
),
account_years AS (
    SELECT account_id, invoice_year, sum(n)::BIGINT AS n_lines, list(net ORDER BY feature_no) AS cents,
           list(net / 100 ORDER BY feature_no) AS spends, min(net) >= 0 AS is_valid
    FROM (SELECT account_id, year(invoiced_at)::INT AS invoice_year, feature_no, count_if(l.feature = f.feature) AS n,
                 sum(if(l.feature = f.feature, amount_cents, 0))::BIGINT AS net
          FROM usable_lines l, features f
          GROUP BY ALL)
    GROUP BY account_id, invoice_year
),

-- The change feed: closures and valid restatements, and the one that holds for each account.
usable_changes AS (
    SELECT * FROM (SELECT DISTINCT *, [fresh, milk, grocery, frozen, detergents_paper, delicassen] AS spends
                   FROM spend_restatements)
    WHERE is_closed OR (list_count(spends || [channel_code, region_code]) = 8 AND list_min(spends) >= 0)
),
latest_changes AS (
    SELECT * FROM usable_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY effective_at DESC, restatement_id DESC) = 1
),

-- The nearest of the three baskets, for every spend vector that the tables hold.
nearest_basket AS (
    SELECT spends, segment,
           list_distance([(ln(1 + spends[i]) - means[i]) / divisors[i] FOR i IN range(1, 7)], centre) AS distance
    FROM (SELECT spends::DOUBLE[] AS spends FROM valid
          UNION SELECT spends FROM usable_changes WHERE NOT is_closed
          UNION SELECT spends FROM account_years WHERE is_valid), scaler_lists, baskets
    WHERE k = 3
    QUALIFY row_number() OVER (PARTITION BY spends ORDER BY distance, segment) = 1
)
