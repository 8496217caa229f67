-- Open order lines with the list of today's gaps of their product.
SELECT line_id, order_id, retailer_id, sku, po_date AS order_date, line_total AS order_value,
       [gtin14_present IS NOT TRUE, upc_present IS NOT TRUE,
        case_dims_present IS NOT TRUE, case_weight_present IS NOT TRUE] AS gaps
FROM retailer_order_lines
JOIN retailer_orders USING (order_id)
LEFT JOIN fields_present_today USING (sku)
WHERE order_id NOT IN (SELECT order_id FROM retailer_shipments WHERE order_id IS NOT NULL)
