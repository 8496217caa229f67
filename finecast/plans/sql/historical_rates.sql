SELECT *, avg(sku_prior_chargeback_rate) OVER () AS default_rate
FROM (
    SELECT sku, coalesce(retailer_id, 'UNKNOWN') AS retailer_id, count(*) AS n_lines,
           avg(sku_prior_chargeback_rate) AS sku_prior_chargeback_rate
    FROM rated_lines WHERE sku IS NOT NULL GROUP BY 1, 2
)
