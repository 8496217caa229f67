WITH states AS (
    SELECT DISTINCT sku, field, snapshot_date,
           [gtin14_present, upc_present, case_dims_present, case_weight_present][field_no] IS TRUE AS is_present
    FROM product_master_history, product_fields
), episodes AS (
    SELECT sku, field, min(snapshot_date) AS gap_start, repaired_on, count(*) AS n_snapshots
    FROM (
        SELECT *, min(snapshot_date) FILTER (is_present) OVER (PARTITION BY sku, field ORDER BY snapshot_date DESC)
            AS repaired_on
        FROM states
    )
    WHERE NOT is_present GROUP BY sku, field, repaired_on
)
SELECT episodes.*, count(line_id) AS n_lines_shipped
FROM episodes LEFT JOIN shipment_lines AS line
    ON line.sku = episodes.sku AND ship_date >= gap_start AND ship_date < coalesce(repaired_on, 'infinity')
GROUP BY ALL
