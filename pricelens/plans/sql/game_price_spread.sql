-- uses: games
SELECT p.title, p.region_name, p.price, s.spread
FROM (SELECT title, region_name, arg_min(current_price, listing_id) AS price
      FROM games WHERE title IS NOT NULL GROUP BY title, region_name) AS p
JOIN (SELECT title, spread FROM (
        SELECT title, round_even((max(price) - min(price)) * 100, 0) / 100 AS spread
        FROM (SELECT title, region_name, arg_min(current_price, listing_id) AS price
              FROM games WHERE title IS NOT NULL GROUP BY title, region_name)
        GROUP BY title)
      ORDER BY spread DESC, title LIMIT 100) AS s ON s.title = p.title
