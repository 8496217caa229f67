WITH pointers(child_key, target_key) AS (VALUES
    ('retailer_order_lines.order_id', 'retailer_orders.order_id'),
    ('retailer_shipments.order_id', 'retailer_orders.order_id'),
    ('retailer_order_lines.sku', 'product_master.sku'),
    ('retailer_chargebacks.sku', 'product_master.sku'),
    ('retailer_orders.retailer_id', 'retailers.retailer_id'),
    ('retailer_chargebacks.retailer_id', 'retailers.retailer_id'),
    ('retailer_deductions.code_id', 'retailer_deduction_codes.code_id'),
    ('retailer_orders.order_id', 'retailer_shipments.order_id')
), cells(name, value) AS (
    SELECT 'retailer_order_lines.order_id', order_id FROM retailer_order_lines
    UNION ALL SELECT 'retailer_order_lines.sku', sku FROM retailer_order_lines
    UNION ALL SELECT 'retailer_shipments.order_id', order_id FROM retailer_shipments
    UNION ALL SELECT 'retailer_orders.order_id', order_id FROM retailer_orders
    UNION ALL SELECT 'retailer_orders.retailer_id', retailer_id FROM retailer_orders
    UNION ALL SELECT 'retailer_chargebacks.sku', sku FROM retailer_chargebacks
    UNION ALL SELECT 'retailer_chargebacks.retailer_id', retailer_id FROM retailer_chargebacks
    UNION ALL SELECT 'retailer_deductions.code_id', code_id FROM retailer_deductions
    UNION ALL SELECT 'retailer_deduction_codes.code_id', code_id FROM retailer_deduction_codes
    UNION ALL SELECT 'product_master.sku', sku FROM product_master
    UNION ALL SELECT 'retailers.retailer_id', retailer_id FROM retailers
)
SELECT child_key, count(child.name) AS n_rows, count(child.name) - count(child.value) AS n_null,
       count(child.value) FILTER (n IS NULL) AS n_dangling, count(*) FILTER (n > 1) AS n_ambiguous
FROM pointers
LEFT JOIN cells AS child ON child.name = child_key
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) AS target
    ON target.name = target_key AND target.value = child.value
GROUP BY child_key
