SELECT listing_id, batch_id, region, title, platforms, release_date, current_price,
       original_price, discount, try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') AS scraped_ts
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY batch_id) AS rn FROM store_listings) AS l
WHERE rn = 1 AND NOT (coalesce(region = 'Region' AND current_price = 'Current Price', FALSE))
  AND regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
