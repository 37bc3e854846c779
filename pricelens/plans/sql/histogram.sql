-- uses: aff, games, payoff
WITH pt AS (
    SELECT coalesce(n.value, p.region) AS region_name, round_even((round_even((work_hours_to_afford) * 1000, 0) / 1000) * 100, 0) / 100 AS work_hours_to_afford
    FROM payoff AS p
    LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'store_region_name') AS n ON n.key = p.region
    WHERE current_price > 0
), vals AS (
    SELECT 'price' AS chart, platform AS grp, price AS v, 40 AS bins, false AS shared FROM aff
    UNION ALL
    SELECT 'discount', region_name, discount, 20, false FROM games
    UNION ALL
    SELECT 'work_hours', region_name, work_hours_to_afford, 40, true FROM pt
), kept AS (
    SELECT * FROM vals WHERE v IS NOT NULL AND grp IS NOT NULL
), ranges AS (
    SELECT k.chart, k.grp,
           CASE WHEN k.shared THEN min(k.v) OVER (PARTITION BY k.chart) ELSE min(k.v) OVER (PARTITION BY k.chart, k.grp) END AS lo_,
           CASE WHEN k.shared THEN max(k.v) OVER (PARTITION BY k.chart) ELSE max(k.v) OVER (PARTITION BY k.chart, k.grp) END AS hi_,
           k.v, k.bins
    FROM kept AS k
), binned AS (
    SELECT chart, grp, lo_, hi_, bins,
           CASE WHEN hi_ = lo_ THEN 1
                ELSE least(CAST(floor((v - lo_) / ((hi_ - lo_) / CAST(bins AS DOUBLE))) AS INTEGER) + 1, bins) END AS bin
    FROM ranges
)
SELECT chart, grp, bin, lo_ + (bin - 1) * ((hi_ - lo_) / CAST(bins AS DOUBLE)) AS lo,
       lo_ + bin * ((hi_ - lo_) / CAST(bins AS DOUBLE)) AS hi, count(*) AS count
FROM binned
GROUP BY chart, grp, bin, lo_, hi_, bins
