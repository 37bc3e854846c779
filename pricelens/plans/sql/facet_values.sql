-- uses: subs, games
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE C) AS INTEGER) AS rank
FROM (SELECT DISTINCT facet, value FROM (
        SELECT 'platform' AS facet, platform AS value FROM subs
        UNION ALL SELECT 'region', region FROM subs
        UNION ALL SELECT 'plan_type', plan_type FROM subs
        UNION ALL SELECT 'store_region', region_name FROM games) WHERE value IS NOT NULL)
