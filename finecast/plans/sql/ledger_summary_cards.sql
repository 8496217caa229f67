WITH filters AS (
    SELECT retailer AS retailer_filter,
           unnest(['', 'HIGH', 'MEDIUM', 'LOW', 'HIGH+MEDIUM', 'HIGH+LOW', 'MEDIUM+LOW', 'HIGH+MEDIUM+LOW'])
               AS tier_filter
    FROM (SELECT retailer FROM risk_ledger UNION SELECT '')
), products AS (
    SELECT filters.*, sku, count(line_id) AS n, count(*) FILTER (risk_tier = 'HIGH') AS high,
           coalesce(sum(dollar_exposure), 0) AS exposure
    FROM filters LEFT JOIN risk_ledger
        ON retailer_filter IN ('', retailer) AND (tier_filter = '' OR contains(tier_filter, risk_tier))
    GROUP BY ALL
)
SELECT retailer_filter, tier_filter, sum(n)::BIGINT AS n_lines, sum(high)::BIGINT AS n_high,
       sum(exposure)::DECIMAL(28, 2) AS total_exposure, first(sku ORDER BY exposure DESC, sku) AS top_sku
FROM products GROUP BY ALL
