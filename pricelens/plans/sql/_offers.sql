SELECT offer_id, batch_id, platform, region, currency, price, plan_type,
       try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') AS scraped_ts
FROM (SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY batch_id) AS rn FROM plan_offers) AS o
WHERE rn = 1 AND regexp_full_match(scraped_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
