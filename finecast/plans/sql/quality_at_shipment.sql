SELECT shipment_id, line_id, line.sku, ship_date, snapshot_date,
       gtin14_present IS NOT TRUE AS gtin14_missing, upc_present IS NOT TRUE AS upc_missing,
       case_dims_present IS NOT TRUE AS case_dims_missing, case_weight_present IS NOT TRUE AS case_weight_missing,
       data_quality_score
FROM shipment_lines AS line
ASOF LEFT JOIN product_master_history AS history ON history.sku = line.sku AND ship_date >= snapshot_date
