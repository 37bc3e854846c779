-- uses: subs
WITH v AS (SELECT view_id, plan_type, lower(trim(query)) AS q FROM dashboard_views WHERE trim(query) <> ''),
     p AS (SELECT q, platform FROM (SELECT DISTINCT q FROM v), (SELECT DISTINCT platform FROM subs)
           WHERE coalesce(TRY(regexp_matches(lower(platform), q)), FALSE))
SELECT v.view_id, row_number() OVER (PARTITION BY v.view_id ORDER BY s.price, s.offer_id) AS rank,
       s.offer_id, s.platform, s.region, s.plan_type, s.price
FROM v JOIN p ON p.q = v.q JOIN subs AS s ON p.platform = s.platform AND (v.plan_type IS NULL OR s.plan_type = v.plan_type)
WHERE s.price > 0
