SELECT line_id, gaps[1] AS gtin14_missing, gaps[2] AS upc_missing, gaps[3] AS case_dims_missing,
       gaps[4] AS case_weight_missing, (4 - list_sum(gaps::INT[]))::DOUBLE AS data_quality_score,
       false AS asn_sent_late, 0 AS days_late, true AS all_labels_scannable,
       coalesce(sku_prior_chargeback_rate, (SELECT max(default_rate) FROM historical_rates), 0)
           AS sku_prior_chargeback_rate,
       feature AS retailer_feature
FROM open_lines LEFT JOIN historical_rates USING (sku, retailer_id) LEFT JOIN model_feature_catalog USING (retailer_id)
