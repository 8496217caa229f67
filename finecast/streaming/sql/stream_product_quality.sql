SELECT sku, snapshot_date,
       gtin14_present IS NOT TRUE AS gtin14_missing, upc_present IS NOT TRUE AS upc_missing,
       case_dims_present IS NOT TRUE AS case_dims_missing, case_weight_present IS NOT TRUE AS case_weight_missing,
       data_quality_score,
       max(snapshot_date) FILTER (gtin14_missing OR upc_missing OR case_dims_missing OR case_weight_missing)
           OVER (PARTITION BY sku) AS last_gap_date
FROM product_master_history
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY snapshot_date DESC) = 1
