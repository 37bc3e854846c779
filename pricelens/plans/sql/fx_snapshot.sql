SELECT '1' AS USD, *
FROM (
    PIVOT (SELECT code,
                  CASE WHEN quote IS NOT NULL AND trim(quote) <> '' THEN quote END AS q,
                  CASE WHEN quote IS NOT NULL AND trim(quote) <> '' THEN quote_id END AS qid
           FROM fx_quotes WHERE code <> 'USD')
    ON code USING arg_min(q, qid)
)
