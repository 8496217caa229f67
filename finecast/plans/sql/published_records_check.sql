WITH published AS (
    SELECT retailer, count(*) AS n, count(*) - count(dollar_exposure) AS n_unpriced FROM risk_ledger GROUP BY retailer
)
SELECT unnest(['risk_ledger', 'whatif_payload']) AS output_name, coalesce(retailer, retailer_id) AS retailer,
       CASE WHEN n IS NULL THEN 'missing' WHEN retailer_id IS NULL THEN 'unexpected' ELSE 'ok' END AS status,
       coalesce(n, 0) AS n_records, coalesce(n_unpriced, 0) AS n_incomplete
FROM published FULL JOIN retailers ON published.retailer = retailer_id
