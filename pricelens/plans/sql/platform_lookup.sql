-- uses: subs, aff
WITH v AS (SELECT view_id, lower(trim(query)) AS q FROM dashboard_views WHERE trim(query) <> ''),
     p AS (SELECT q, platform FROM (SELECT DISTINCT q FROM v), (SELECT DISTINCT platform FROM subs)
           WHERE coalesce(TRY(regexp_matches(lower(platform), q)), FALSE)),
     m AS (SELECT v.view_id, arg_min(s.platform, s.offer_id) AS platform, count(DISTINCT s.region) AS regions,
                  count(DISTINCT s.plan_type) AS plans, min(s.price) FILTER (WHERE s.price > 0) AS min_price,
                  max(s.price) FILTER (WHERE s.price > 0) AS max_price
           FROM v JOIN p ON p.q = v.q JOIN subs AS s ON p.platform = s.platform GROUP BY v.view_id),
     h AS (SELECT platform, median(hours_to_afford) AS median_hours, arg_min(region, (price, offer_id)) AS cheapest_region
           FROM aff GROUP BY platform)
SELECT m.*, h.median_hours, h.cheapest_region FROM m LEFT JOIN h ON h.platform = m.platform
