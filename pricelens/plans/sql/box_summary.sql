-- uses: aff, games, subs
WITH region_wage AS (
    SELECT region, arg_min(hourly_wage_usd, (offer_id, country_code)) AS hourly_wage_usd FROM aff GROUP BY region
), edges AS (
    SELECT quantile_cont(hourly_wage_usd, 0.25) AS q1, quantile_cont(hourly_wage_usd, 0.5) AS q2,
           quantile_cont(hourly_wage_usd, 0.75) AS q3
    FROM region_wage
), wq AS (
    SELECT CASE WHEN w.hourly_wage_usd <= e.q1 THEN 'Q1 (Lowest)' WHEN w.hourly_wage_usd <= e.q2 THEN 'Q2'
                WHEN w.hourly_wage_usd <= e.q3 THEN 'Q3' ELSE 'Q4 (Highest)' END AS quartile,
           w.hourly_wage_usd
    FROM region_wage AS w CROSS JOIN edges AS e
), vals AS (
    SELECT 'discount' AS chart, region_name AS grp, abs(discount) AS v FROM games WHERE discount < 0
    UNION ALL
    SELECT 'price', platform, price FROM subs WHERE price > 0
    UNION ALL
    SELECT 'wage', quartile, hourly_wage_usd FROM wq
), kept AS (
    SELECT * FROM vals WHERE v IS NOT NULL AND grp IS NOT NULL
), q AS (
    SELECT chart, grp, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM kept GROUP BY chart, grp
)
SELECT q.chart, q.grp, q.q1, q.median, q.q3,
       min(CASE WHEN k.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN k.v END) AS whisker_lo,
       max(CASE WHEN k.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1) THEN k.v END) AS whisker_hi,
       count(*) FILTER (WHERE NOT (k.v BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM q JOIN kept AS k ON k.chart = q.chart AND k.grp = q.grp
GROUP BY q.chart, q.grp, q.q1, q.median, q.q3
