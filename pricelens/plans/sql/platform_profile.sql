-- uses: subs, aff
SELECT s.platform, s.regions, s.plans, s.min_price, s.max_price, h.median_hours, c.cheapest_region
FROM (SELECT platform, count(DISTINCT region) AS regions, count(DISTINCT plan_type) AS plans,
             min(price) FILTER (WHERE price > 0) AS min_price, max(price) FILTER (WHERE price > 0) AS max_price
      FROM subs GROUP BY platform) AS s
LEFT JOIN (SELECT platform, median(hours_to_afford) AS median_hours FROM aff GROUP BY platform) AS h ON h.platform = s.platform
LEFT JOIN (SELECT platform, arg_min(region, (price, offer_id)) AS cheapest_region FROM subs WHERE price > 0 GROUP BY platform) AS c
  ON c.platform = s.platform
