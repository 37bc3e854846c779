-- uses: games
WITH r AS (SELECT *, discount < 0 AS on_sale, lead(listing_id) OVER w IS NOT NULL AS seen_later,
                  row_number() OVER w - row_number() OVER (PARTITION BY region, title, discount < 0 ORDER BY scraped_ts, listing_id) AS run
           FROM games WHERE title IS NOT NULL
           WINDOW w AS (PARTITION BY region, title ORDER BY scraped_ts, listing_id)),
     p AS (SELECT region, title, run, min(scraped_ts) AS started_at, max(scraped_ts) AS last_seen_at, count(*) AS listings,
                  max(abs(discount)) AS max_discount, min(current_price) AS min_price, bool_and(seen_later) AS ended
           FROM r WHERE on_sale GROUP BY region, title, run)
SELECT region, title, row_number() OVER (PARTITION BY region, title ORDER BY run) AS period, started_at, last_seen_at,
       listings, max_discount, min_price, ended
FROM p
