-- uses: subs
SELECT m.region, m.platform, m.median_price,
       first(m.platform) OVER (PARTITION BY m.region ORDER BY m.median_price, m.platform
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cheapest_platform,
       first(m.platform) OVER (PARTITION BY m.region ORDER BY m.median_price DESC, m.platform
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS dearest_platform
FROM (SELECT region, platform, round_even((median(price)) * 100, 0) / 100 AS median_price FROM subs WHERE price > 0 GROUP BY region, platform) AS m
