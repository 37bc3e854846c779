-- uses: games
WITH r AS (SELECT listing_id, region, title, scraped_ts, current_price,
                  min(current_price) OVER (PARTITION BY region, title ORDER BY scraped_ts, listing_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
           FROM games WHERE title IS NOT NULL)
SELECT *, round_even((previous_low - current_price) * 100, 0) / 100 AS price_drop FROM r WHERE current_price < previous_low
