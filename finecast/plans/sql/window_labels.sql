SELECT shipment_id, line_id, count(chargeback_id) AS n_chargebacks,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS window_amount, (n_chargebacks > 0)::INT AS chargeback
FROM shipment_lines AS line
LEFT JOIN retailer_chargebacks AS charge
    ON line.sku = charge.sku AND line.retailer_id = charge.retailer_id AND month - ship_date BETWEEN 1 AND 90
GROUP BY shipment_id, line_id
