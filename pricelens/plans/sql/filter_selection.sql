-- uses: subs
SELECT offer_id, platform, region, price FROM subs
WHERE platform IN ('Tunewave', 'Flixora')
  AND region IN (SELECT region FROM subs GROUP BY region ORDER BY count(*) DESC, region LIMIT 10)
