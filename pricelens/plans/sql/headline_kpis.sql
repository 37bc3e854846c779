-- uses: subs, aff, games
SELECT (SELECT count(DISTINCT region) FROM subs) AS regions, CAST(4 AS BIGINT) AS platforms,
       (SELECT median(price) FROM subs) AS median_price,
       (SELECT count(DISTINCT title) FROM games) AS titles,
       (SELECT median(hours_to_afford) FROM aff) AS median_hours
