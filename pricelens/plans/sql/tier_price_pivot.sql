-- uses: subs
SELECT platform, plan_tier, round_even((median(price)) * 100, 0) / 100 AS median_price FROM subs WHERE price > 0 GROUP BY platform, plan_tier
