-- Training rows with their split and what the risk rule makes of them.
SELECT features.*, split,
       if(asn_sent_late, 9, 1) * CASE WHEN days_late > 5 THEN 3 WHEN days_late > 2 THEN 1.8 ELSE 1 END::DOUBLE
       * if(gtin14_missing, 4, 1) * if(upc_missing, 2.5, 1)
       * if(case_dims_missing, 2, 1) * if(case_weight_missing, 1.8, 1)
       * CASE WHEN data_quality_score <= 1 THEN 3 WHEN data_quality_score <= 2 THEN 2
              WHEN data_quality_score <= 3 THEN 1.4 ELSE 1 END AS multiplier,
       round(least(0.014 * multiplier, 0.85), 6) AS rule_probability
FROM training_features AS features JOIN temporal_split USING (shipment_id, line_id)
