-- uses: games
SELECT CAST(row_number() OVER (ORDER BY discount_pct DESC, title) AS INTEGER) AS rank, title, region_name,
       discount_pct, current_price, original_price
FROM (SELECT title, arg_min(region_name, (-abs(discount), listing_id)) AS region_name,
             max(abs(discount)) AS discount_pct,
             arg_min(current_price, (-abs(discount), listing_id)) AS current_price,
             arg_min(original_price, (-abs(discount), listing_id)) AS original_price
      FROM games WHERE discount < 0 AND title IS NOT NULL GROUP BY title)
ORDER BY discount_pct DESC, title LIMIT 50
