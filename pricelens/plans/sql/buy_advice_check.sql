-- uses: games
WITH g AS (SELECT * FROM games WHERE title IS NOT NULL AND current_price > 0),
     judged AS (
    SELECT a.region, CASE WHEN abs(a.discount) >= 20 OR a.original_price <= 15 THEN 'Buy now' ELSE 'Wait' END AS advice,
           a.current_price, min(b.current_price) AS later_low
    FROM g AS a JOIN g AS b ON b.region = a.region AND b.title = a.title
                           AND b.scraped_ts > a.scraped_ts AND b.scraped_ts <= a.scraped_ts + INTERVAL 720 HOURS
    WHERE a.original_price IS NOT NULL
    GROUP BY a.listing_id, a.region, a.discount, a.original_price, a.current_price
)
SELECT region, advice, count(*) AS judged,
       count(*) FILTER (WHERE (advice = 'Wait') = (later_low < current_price)) AS right_calls,
       avg(current_price - later_low) AS mean_saving
FROM judged GROUP BY region, advice
