-- Bucket frequencies counted in as many equal bins as there are buckets.
WITH totals AS (
    SELECT *, male_10 + male_20 + male_30 + male_40 + male_50
        + female_10 + female_20 + female_30 + female_40 + female_50 AS total
    FROM footfall
),
buckets AS (SELECT count(*) AS frequency FROM totals WHERE total IS NOT NULL GROUP BY floor(total / 100)),
-- Counted in halves, so that a range widened by 0.5 still has integer ends.
spans AS (
    SELECT 2 * frequency AS halves, count(*) OVER () AS n,
        (min(frequency) OVER () = max(frequency) OVER ())::INTEGER AS widening,
        2 * min(frequency) OVER () - widening AS low, 2 * max(frequency) OVER () + widening AS high
    FROM buckets
),
bins AS (SELECT unnest(range(n)) AS bin_no, * FROM (SELECT DISTINCT n, low, high FROM spans)),
placed AS (SELECT least((halves - low) * n // (high - low), n - 1) AS bin_no FROM spans)
SELECT bins.bin_no,
    (low + bins.bin_no * (high - low) / n) / 2 AS low_edge,
    (low + (bins.bin_no + 1) * (high - low) / n) / 2 AS high_edge,
    count(placed.bin_no) AS n_buckets
FROM bins LEFT JOIN placed ON bins.bin_no = placed.bin_no
GROUP BY ALL
