-- uses: subs, aff, games
WITH a AS (SELECT v.view_id, a.* FROM dashboard_views AS v
           JOIN aff AS a ON list_contains(v.platforms, a.platform) AND list_contains(v.regions, a.region)),
     s AS (SELECT v.view_id, s.* FROM dashboard_views AS v
           JOIN subs AS s ON list_contains(v.platforms, s.platform) AND list_contains(v.regions, s.region) WHERE s.price > 0),
     g AS (SELECT v.view_id, g.* FROM dashboard_views AS v JOIN games AS g ON list_contains(v.store_regions, g.region_name)),
     pairs AS (SELECT view_id, region, platform, median(hours_to_afford) AS hours,
                      sum(CAST(round(hours_to_afford * 100) AS BIGINT)) / count(*) AS mean
               FROM a GROUP BY ALL),
     scores AS (SELECT view_id, region, avg(hours) AS score FROM pairs GROUP BY view_id, region
                QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY score, region) <= 50),
     winners AS (SELECT view_id, region, first(platform ORDER BY mean, platform) AS platform FROM pairs GROUP BY ALL),
     deals AS (SELECT view_id, title, region_name, abs(discount) AS off FROM g WHERE discount < 0 AND title IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY view_id, title ORDER BY abs(discount) DESC, listing_id) = 1)
SELECT view_id, 'most_affordable_pairs' AS chart, region AS name, platform AS detail, hours AS value
FROM (FROM pairs QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY hours, region, platform) <= 40)
UNION ALL SELECT p.view_id, 'affordability_heatmap', p.region, p.platform, p.hours
FROM pairs AS p JOIN scores AS c ON c.view_id = p.view_id AND c.region = p.region
UNION ALL SELECT view_id, 'tier_counts', affordability_tier, '', count(*) FROM a WHERE affordability_tier IS NOT NULL GROUP BY ALL
UNION ALL SELECT view_id, 'platform_median_hours', platform, '', median(hours_to_afford) FROM a GROUP BY ALL
UNION ALL SELECT view_id, 'best_platform_share', platform, '', count(*) FROM winners GROUP BY ALL
UNION ALL SELECT view_id, 'tier_price_pivot', platform, plan_tier, median(price) FROM s GROUP BY ALL
UNION ALL SELECT view_id, 'game_region_summary', region_name, '', avg(current_price) FROM g GROUP BY ALL
UNION ALL SELECT view_id, 'top_deals', title, region_name, off
FROM (FROM deals QUALIFY row_number() OVER (PARTITION BY view_id ORDER BY off DESC, title) <= 20)
