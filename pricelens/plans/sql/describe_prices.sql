-- uses: aff
SELECT platform, count(price) AS count, round_even((avg(CAST(price AS DECIMAL(18,2)))) * 1000, 0) / 1000 AS mean, round_even((median(price)) * 1000, 0) / 1000 AS median,
       round_even((stddev_samp(price)) * 1000, 0) / 1000 AS std, round_even((min(price)) * 1000, 0) / 1000 AS min, round_even((max(price)) * 1000, 0) / 1000 AS max,
       CASE WHEN var_pop(price) > 0 THEN round_even((skewness(price) * (count(price) - 2) / sqrt(count(price) * (count(price) - 1))) * 10000, 0) / 10000 END AS skewness,
       CASE WHEN var_pop(price) > 0 THEN round_even((kurtosis_pop(price)) * 10000, 0) / 10000 END AS kurtosis
FROM aff GROUP BY platform
