-- uses: games
WITH t AS (SELECT title, regexp_replace(lower(title), '[^a-z0-9]', '', 'g') AS match_key, count(*) AS listings,
                  count(DISTINCT region) AS stores
           FROM games WHERE title IS NOT NULL GROUP BY title)
SELECT title, match_key, listings, stores,
       first_value(title) OVER (PARTITION BY match_key ORDER BY listings DESC, title) AS main_title
FROM t WHERE match_key <> ''
QUALIFY count(*) OVER (PARTITION BY match_key) > 1
