SELECT shipment_id, line_id, order_id, retailer_id, sku, ship_date, line_total,
       coalesce(asn_sent_late, false) AS asn_sent_late, coalesce(all_labels_scannable, true) AS all_labels_scannable,
       greatest(coalesce(delivery_date - requested_ship_date, 0), 0)::INT AS days_late
FROM retailer_shipments JOIN retailer_orders USING (order_id) JOIN retailer_order_lines USING (order_id)
WHERE ship_date IS NOT NULL
