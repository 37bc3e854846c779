SELECT 'region' AS kind, r.value, coalesce(m.value, r.value) AS label, m.key IS NOT NULL AS mapped
FROM (SELECT DISTINCT region AS value FROM store_listings WHERE region IS NOT NULL) AS r
LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'store_region_name') AS m ON m.key = r.value
UNION ALL
SELECT 'plan', p.value, coalesce(m.value, p.value), m.key IS NOT NULL
FROM (SELECT DISTINCT plan_type AS value FROM plan_offers WHERE plan_type IS NOT NULL) AS p
LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'plan_tier') AS m ON m.key = p.value
