-- uses: games, wages
SELECT g.listing_id, w.country_code, g.region, sc.value AS country_name, g.title, g.platforms,
       g.current_price, g.original_price, g.discount, w.hourly_wage_usd,
       round_even((g.current_price / w.hourly_wage_usd) * 1000, 0) / 1000 AS work_hours_to_afford,
       round_even((g.current_price) * 100, 0) / 100 AS play_hours_to_payoff,
       CASE WHEN g.original_price IS NOT NULL THEN round_even((greatest(g.original_price - g.current_price, 0.0)) * 100, 0) / 100 END AS savings_usd,
       abs(g.discount) AS discount_pct,
       CAST(coalesce(CASE WHEN regexp_full_match(g.release_date, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
              THEN datediff('day', CAST(try_strptime(g.release_date, '%d %b, %Y') AS DATE), DATE '2026-04-08') END, 0) AS INTEGER) AS days_since_release
FROM games AS g
JOIN (SELECT DISTINCT key, value FROM code_maps WHERE kind = 'store_country') AS sc ON sc.key = g.region
JOIN wages AS w ON w.country_name = sc.value
