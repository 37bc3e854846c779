-- uses: subs, wages
SELECT s.offer_id, w.country_code, s.platform, s.region, s.plan_type, s.plan_tier, s.price,
       s.scraped_ts, w.hourly_wage_usd, h.hours_to_afford,
       CASE WHEN h.hours_to_afford > 0 AND h.hours_to_afford <= 1 THEN '<1h (Very Affordable)'
            WHEN h.hours_to_afford > 1 AND h.hours_to_afford <= 5 THEN '1-5h (Affordable)'
            WHEN h.hours_to_afford > 5 AND h.hours_to_afford <= 15 THEN '5-15h (Moderate)'
            WHEN h.hours_to_afford > 15 AND h.hours_to_afford <= 50 THEN '15-50h (Expensive)'
            WHEN h.hours_to_afford > 50 AND h.hours_to_afford <= 9999 THEN '>50h (Very Expensive)' END AS affordability_tier
FROM subs AS s
JOIN wages AS w ON w.country_name = s.region
CROSS JOIN LATERAL (SELECT round_even((s.price / w.hourly_wage_usd) * 100, 0) / 100 AS hours_to_afford) AS h
WHERE s.price > 0
