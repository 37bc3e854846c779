-- uses: priced_subs
SELECT p.offer_id, p.platform, p.region, p.plan_type, coalesce(t.value, p.plan_type) AS plan_tier,
       p.price, p.scraped_ts, 'USD' AS currency
FROM priced_subs AS p
LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'plan_tier') AS t ON t.key = p.plan_type
WHERE p.price IS NOT NULL
