-- uses: aff, payoff
SELECT col, value, CAST(CASE WHEN value IS NULL THEN -1 ELSE dense_rank() OVER (PARTITION BY col, value IS NULL ORDER BY value COLLATE C) - 1 END AS INTEGER) AS code
FROM (SELECT DISTINCT 'platform' AS col, platform AS value FROM aff
      UNION SELECT DISTINCT 'affordability_tier', affordability_tier FROM aff
      UNION SELECT DISTINCT 'region', region FROM payoff
      UNION SELECT DISTINCT 'platforms', coalesce(platforms, '') FROM payoff)
