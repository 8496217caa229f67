WITH marked AS (
    SELECT shipment_id, line_id
    FROM chargeback_upsert JOIN shipment_lines USING (retailer_id, sku)
    WHERE month - ship_date BETWEEN 1 AND 90
    QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY ship_date DESC, shipment_id DESC, line_id DESC) = 1
)
SELECT shipment_id, line_id, retailer_id, sku, ship_date, chargeback AS old_label, coalesce(mark, 0) AS new_label
FROM rated_lines LEFT JOIN (SELECT DISTINCT *, 1 AS mark FROM marked) USING (shipment_id, line_id)
WHERE old_label <> new_label
