SELECT line_id, row_number() OVER (ORDER BY dollar_exposure DESC NULLS LAST, line_id) AS queue_position,
       sku, ship_date, probability, dollar_exposure, risk_tier, attribution_string
FROM risk_ledger WHERE retailer = 'RET-BRINDLEMART' AND risk_tier IN ('HIGH', 'MEDIUM')
