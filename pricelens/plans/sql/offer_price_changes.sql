-- uses: subs
WITH last_of_day AS (
    SELECT platform, region, plan_type, CAST(scraped_ts AS DATE) AS scrape_date, price,
           count(*) OVER (PARTITION BY platform, region, plan_type, CAST(scraped_ts AS DATE)) AS offers,
           row_number() OVER (PARTITION BY platform, region, plan_type, CAST(scraped_ts AS DATE)
                              ORDER BY scraped_ts DESC, offer_id DESC) AS rn
    FROM subs
), daily AS (
    SELECT platform, region, plan_type, scrape_date, price, offers,
           CAST(round_even(price * 100, 0) AS BIGINT) AS cents
    FROM last_of_day WHERE rn = 1
), chained AS (
    SELECT *, lag(scrape_date) OVER (PARTITION BY platform, region, plan_type ORDER BY scrape_date) AS prev_date,
           lag(cents) OVER (PARTITION BY platform, region, plan_type ORDER BY scrape_date) AS prev_cents
    FROM daily
)
SELECT platform, region, plan_type, scrape_date, prev_date, prev_cents / 100.0 AS prev_price, price,
       (cents - prev_cents) / 100.0 AS change_usd,
       CASE WHEN prev_cents <> 0 THEN round_even((cents - prev_cents) * 100.0 / prev_cents * 100, 0) / 100 END AS change_pct,
       offers
FROM chained
WHERE prev_date IS NOT NULL
