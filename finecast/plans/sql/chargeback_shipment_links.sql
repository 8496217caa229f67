SELECT chargeback_id, amount, shipment_id, line_id, order_id, ship_date, (month - ship_date)::INT AS lag_days
FROM retailer_chargebacks AS charge
LEFT JOIN shipment_lines AS line
    ON line.sku = charge.sku AND line.retailer_id = charge.retailer_id AND month - ship_date BETWEEN 1 AND 90
QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY ship_date DESC, shipment_id DESC, line_id DESC) = 1
