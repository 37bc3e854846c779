-- uses: subs, aff, games
WITH s AS (SELECT v.view_id, count(DISTINCT s.region) AS region_count, median(s.price) AS median_price
           FROM dashboard_views AS v JOIN subs AS s ON list_contains(v.platforms, s.platform) AND list_contains(v.regions, s.region)
           GROUP BY v.view_id),
     a AS (SELECT v.view_id, median(a.hours_to_afford) AS median_hours
           FROM dashboard_views AS v JOIN aff AS a ON list_contains(v.platforms, a.platform) AND list_contains(v.regions, a.region)
           GROUP BY v.view_id),
     g AS (SELECT v.view_id, count(DISTINCT g.title) AS title_count
           FROM dashboard_views AS v JOIN games AS g ON list_contains(v.store_regions, g.region_name)
           GROUP BY v.view_id)
SELECT v.view_id, coalesce(s.region_count, 0) AS region_count, len(list_distinct(v.platforms)) AS platform_count,
       s.median_price, coalesce(g.title_count, 0) AS title_count, a.median_hours
FROM dashboard_views AS v
LEFT JOIN s ON s.view_id = v.view_id LEFT JOIN a ON a.view_id = v.view_id LEFT JOIN g ON g.view_id = v.view_id
