SELECT feature, count(chargeback) AS n_rows, avg(value) AS mean_value,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT chargeback) > 1 THEN corr(value, chargeback) END
           AS correlation
FROM model_feature_catalog LEFT JOIN feature_values USING (feature)
WHERE retailer_id IS NULL GROUP BY feature
