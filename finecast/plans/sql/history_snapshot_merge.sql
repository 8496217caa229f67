WITH new AS (
    SELECT sku, DATE '2025-08-01' AS snapshot_date, * EXCLUDE (sku),
           gtin14_present::INT + upc_present::INT + case_dims_present::INT + case_weight_present::INT
               AS data_quality_score
    FROM fields_present_today
)
SELECT * FROM new
UNION BY NAME
SELECT * FROM product_master_history ANTI JOIN new USING (sku, snapshot_date)
