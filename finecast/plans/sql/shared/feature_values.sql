-- Each numeric column of each training row, with true as 1.
SELECT ship_date, split, chargeback, entry.key AS feature, entry.value AS value
FROM (
    SELECT *, unnest(map_entries(MAP {
        'units_ordered': units_ordered, 'asn_sent': asn_sent::INT, 'asn_sent_late': asn_sent_late::INT,
        'days_late': days_late, 'all_labels_scannable': all_labels_scannable::INT,
        'gtin14_missing': gtin14_missing::INT, 'upc_missing': upc_missing::INT,
        'case_dims_missing': case_dims_missing::INT, 'case_weight_missing': case_weight_missing::INT,
        'data_quality_score': data_quality_score, 'ship_month': ship_month, 'ship_quarter': ship_quarter,
        'sku_prior_chargeback_rate': sku_prior_chargeback_rate, 'chargeback': chargeback
    })) AS entry
    FROM rule_scored_lines
)
