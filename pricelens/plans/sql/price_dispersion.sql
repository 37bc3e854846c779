-- uses: subs
SELECT platform, plan_tier, min_price, max_price, median_price, regions,
       CASE WHEN min_price <> 0 THEN round_even((max_price / min_price) * 100, 0) / 100 END AS ratio
FROM (SELECT platform, plan_tier, round_even((min(price)) * 100, 0) / 100 AS min_price, round_even((max(price)) * 100, 0) / 100 AS max_price,
             round_even((median(price)) * 100, 0) / 100 AS median_price, count(DISTINCT region) AS regions
      FROM subs WHERE price > 0 GROUP BY platform, plan_tier)
