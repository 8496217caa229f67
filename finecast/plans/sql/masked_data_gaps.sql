SELECT field, gaps[field_no] AS missing_then,
       [gtin14_present, upc_present, case_dims_present, case_weight_present][field_no] IS NOT TRUE AS missing_now,
       count(*) AS n_lines, sum(n_linked)::BIGINT AS n_chargebacks, sum(linked_amount)::DECIMAL(28, 2) AS linked_amount
FROM charged_lines LEFT JOIN fields_present_today USING (sku), product_fields
GROUP BY ALL
