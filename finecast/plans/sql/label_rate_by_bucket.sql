SELECT entry.key AS feature, coalesce(entry.value, 'unknown') AS bucket, count(*) AS n_lines,
       sum(chargeback)::BIGINT AS n_positive, avg(chargeback) AS label_rate,
       label_rate / (SELECT nullif(avg(chargeback), 0) FROM charged_lines) AS lift
FROM (
    SELECT chargeback, unnest(map_entries(MAP {
        'asn_sent_late': asn_sent_late::VARCHAR, 'all_labels_scannable': all_labels_scannable::VARCHAR,
        'gtin14_missing': gtin14_missing::VARCHAR, 'upc_missing': upc_missing::VARCHAR,
        'case_dims_missing': case_dims_missing::VARCHAR, 'case_weight_missing': case_weight_missing::VARCHAR,
        'days_late': CASE WHEN days_late <= 2 THEN '0-2' WHEN days_late <= 5 THEN '3-5' ELSE '6+' END,
        'data_quality_score': data_quality_score::VARCHAR, 'retailer_id': retailer_id
    })) AS entry
    FROM charged_lines
)
GROUP BY 1, 2
