-- Shipment lines with their product data and the chargebacks linked to them.
SELECT lines.*, quality.* EXCLUDE (shipment_id, line_id, sku, ship_date),
       [gtin14_missing, upc_missing, case_dims_missing, case_weight_missing] AS gaps,
       coalesce(n_linked, 0) AS n_linked, coalesce(linked_amount, 0) AS linked_amount,
       first_charged, (n_linked IS NOT NULL)::INT AS chargeback
FROM shipment_lines AS lines
JOIN quality_at_shipment AS quality USING (shipment_id, line_id)
LEFT JOIN (
    SELECT shipment_id, line_id, count(*) AS n_linked, sum(amount) AS linked_amount,
           min(ship_date + lag_days) AS first_charged
    FROM chargeback_shipment_links GROUP BY ALL
) USING (shipment_id, line_id)
