-- uses: offers, priced_subs, listings, priced_games, usable_wages, wages, rates
WITH o AS (SELECT 'subscriptions' AS dataset, CASE WHEN p.offer_id IS NULL THEN 'bad_timestamp' WHEN p.price IS NOT NULL THEN 'kept'
                  WHEN p.amount IS NULL THEN 'no_amount' ELSE 'no_rate' END AS outcome
           FROM (SELECT DISTINCT offer_id FROM plan_offers) AS r LEFT JOIN priced_subs AS p ON p.offer_id = r.offer_id),
     g AS (SELECT 'games' AS dataset, CASE WHEN l.listing_id IS NULL AND r.header THEN 'header' WHEN l.listing_id IS NULL THEN 'bad_timestamp'
                  WHEN p.listing_id IS NULL THEN 'no_title' WHEN p.current_usd IS NOT NULL THEN 'kept'
                  WHEN NOT regexp_matches(coalesce(l.current_price, ''), '[0-9]') THEN 'no_amount' ELSE 'no_rate' END AS outcome
           FROM (SELECT listing_id, bool_or(coalesce(region = 'Region' AND current_price = 'Current Price', FALSE)) AS header
                 FROM store_listings GROUP BY listing_id) AS r
           LEFT JOIN listings AS l ON l.listing_id = r.listing_id LEFT JOIN priced_games AS p ON p.listing_id = r.listing_id),
     w AS (SELECT 'wages' AS dataset, CASE WHEN n.country_code IS NOT NULL THEN 'kept' WHEN u.country_code IS NOT NULL THEN 'no_name'
                  ELSE 'no_wage' END AS outcome
           FROM (SELECT DISTINCT country_code FROM wage_payloads WHERE request = 'indicator' AND country_code IS NOT NULL) AS c
           LEFT JOIN wages AS n ON n.country_code = c.country_code LEFT JOIN usable_wages AS u ON u.country_code = c.country_code),
     f AS (SELECT 'rates' AS dataset, CASE WHEN r.currency_code IS NULL THEN 'no_rate' ELSE 'kept' END AS outcome
           FROM (SELECT DISTINCT code FROM fx_quotes) AS c LEFT JOIN rates AS r ON r.currency_code = c.code)
SELECT dataset, outcome, count(*) AS records
FROM (SELECT * FROM o UNION ALL SELECT * FROM g UNION ALL SELECT * FROM w UNION ALL SELECT * FROM f) GROUP BY ALL
