-- uses: subs
WITH l AS (SELECT region, platform, plan_tier, median(price) AS local FROM subs WHERE price > 0 GROUP BY ALL),
     u AS (SELECT platform, plan_tier, median(local) AS usual FROM l GROUP BY ALL)
SELECT l.region, median(l.local / u.usual) AS price_level, count(*) AS plans
FROM l JOIN u ON l.platform IS NOT DISTINCT FROM u.platform AND l.plan_tier IS NOT DISTINCT FROM u.plan_tier
GROUP BY l.region
