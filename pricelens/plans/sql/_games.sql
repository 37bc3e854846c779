-- uses: priced_games
SELECT g.listing_id, g.region, coalesce(n.value, g.region) AS region_name, g.title_clean AS title,
       g.platforms, g.release_date, g.current_usd AS current_price, g.original_usd AS original_price,
       g.discount_value AS discount, g.scraped_ts, 'USD' AS currency
FROM priced_games AS g
LEFT JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'store_region_name') AS n ON n.key = g.region
WHERE g.current_usd IS NOT NULL
