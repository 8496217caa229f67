SELECT sku,
       gtin14 IS NOT NULL AS gtin14_present,
       upc IS NOT NULL AS upc_present,
       coalesce(NOT (isnan(case_length_in) OR isnan(case_width_in) OR isnan(case_height_in)), false)
           AS case_dims_present,
       coalesce(NOT isnan(case_weight_lbs), false) AS case_weight_present
FROM product_master
