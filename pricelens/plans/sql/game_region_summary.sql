-- uses: games
SELECT region_name, round_even((avg(CAST(current_price AS DECIMAL(18,2)))) * 100, 0) / 100 AS avg_current, round_even((avg(CAST(original_price AS DECIMAL(18,2)))) * 100, 0) / 100 AS avg_original,
       round_even((avg(discount)) * 100, 0) / 100 AS avg_discount, count(title) AS titles
FROM games GROUP BY region_name
