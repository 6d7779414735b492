WITH ends AS (
    SELECT k, first(segment ORDER BY total DESC, segment) AS high_segment,
           first(segment ORDER BY total, segment) AS low_segment, max(total) AS high_total, min(total) AS low_total
    FROM segment_traits
    GROUP BY k
)
SELECT ends.k, high.feature, high_segment, low_segment, high_total, low_total, (high.tenths - low.tenths) / 10 AS gap,
       row_number() OVER (PARTITION BY ends.k ORDER BY gap DESC, high.feature_no)::INT AS gap_rank
FROM ends
JOIN segment_means high ON high.k = ends.k AND high.segment = high_segment
JOIN segment_means low ON low.k = ends.k AND low.segment = low_segment AND low.feature = high.feature
