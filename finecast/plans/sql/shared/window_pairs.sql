-- Each chargeback with the number of its pair's lines shipped 0 to 90 days before.
SELECT chargeback_id, count(line_id) AS n_partners
FROM retailer_chargebacks AS charge
LEFT JOIN shipment_lines AS line
    ON line.sku = charge.sku AND line.retailer_id = charge.retailer_id AND month - ship_date BETWEEN 0 AND 90
GROUP BY ALL
