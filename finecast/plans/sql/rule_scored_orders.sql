SELECT line_id, order_id, retailer_id, sku, order_date, order_value, probability::DOUBLE AS chargeback_probability,
       if(order_value < 0, 0, order_value * probability)::DECIMAL(38, 8) AS dollar_exposure,
       CASE WHEN probability >= 0.5 THEN 'HIGH' WHEN probability >= 0.25 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM open_lines JOIN gap_risks USING (gaps)
