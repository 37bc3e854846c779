-- uses: offers, aff
WITH a AS (SELECT a.region, a.platform, a.hours_to_afford AS h, o.batch_id = (SELECT max(batch_id) FROM plan_offers) AS is_new
           FROM aff AS a JOIN offers AS o ON o.offer_id = a.offer_id),
     p AS (SELECT region, platform, sum(CAST(round(h * 100) AS BIGINT)) / count(*) AS mean,
                  sum(CAST(round(h * 100) AS BIGINT)) FILTER (WHERE NOT is_new) / nullif(count(*) FILTER (WHERE NOT is_new), 0) AS old_mean
           FROM a GROUP BY region, platform),
     b AS (SELECT region, first(platform ORDER BY mean, platform) AS new_platform,
                  first(platform ORDER BY old_mean, platform) FILTER (WHERE old_mean IS NOT NULL) AS old_platform
           FROM p GROUP BY region)
SELECT a.region, count(*) FILTER (WHERE is_new) AS new_rows, avg(h) FILTER (WHERE NOT is_new) AS old_hours, avg(h) AS new_hours,
       b.old_platform, b.new_platform
FROM a JOIN b ON b.region = a.region GROUP BY a.region, b.old_platform, b.new_platform HAVING bool_or(is_new)
