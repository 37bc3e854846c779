-- uses: aff
SELECT quartile, round_even((avg(CAST(hourly_wage_usd AS DECIMAL(18,2)))) * 100, 0) / 100 AS mean_wage, round_even((min(hourly_wage_usd)) * 100, 0) / 100 AS min_wage,
       round_even((max(hourly_wage_usd)) * 100, 0) / 100 AS max_wage, count(*) AS regions
FROM (SELECT w.region, w.hourly_wage_usd,
       CASE WHEN w.hourly_wage_usd <= e.q1 THEN 'Q1 (Lowest)' WHEN w.hourly_wage_usd <= e.q2 THEN 'Q2'
            WHEN w.hourly_wage_usd <= e.q3 THEN 'Q3' ELSE 'Q4 (Highest)' END AS quartile
FROM (SELECT region, arg_min(hourly_wage_usd, (offer_id, country_code)) AS hourly_wage_usd FROM aff GROUP BY region) AS w
CROSS JOIN (SELECT quantile_cont(hourly_wage_usd, 0.25) AS q1, quantile_cont(hourly_wage_usd, 0.5) AS q2,
                   quantile_cont(hourly_wage_usd, 0.75) AS q3
            FROM (SELECT region, arg_min(hourly_wage_usd, (offer_id, country_code)) AS hourly_wage_usd FROM aff GROUP BY region)) AS e) GROUP BY quartile
