-- uses: aff
SELECT best_platform, count(*) AS regions FROM (SELECT region, round_even((avg(CAST(price AS DECIMAL(18,2)))) * 100, 0) / 100 AS avg_price,
       arg_min(hourly_wage_usd, (offer_id, country_code)) AS wage,
       round_even((avg(CAST(hours_to_afford AS DECIMAL(18,2)))) * 100, 0) / 100 AS avg_hours, round_even((min(hours_to_afford)) * 100, 0) / 100 AS min_hours,
       (SELECT p.platform FROM (SELECT a2.platform, avg(a2.hours_to_afford) AS m FROM aff AS a2
                                WHERE a2.region = a.region GROUP BY a2.platform) AS p
        ORDER BY p.m, p.platform LIMIT 1) AS best_platform
FROM aff AS a GROUP BY region) GROUP BY best_platform
