WITH linked AS (
    SELECT chargeback_id, CASE WHEN line_id IS NOT NULL THEN concat_ws(',',
        if(gtin14_missing, 'gtin14', NULL), if(upc_missing, 'upc', NULL),
        if(case_dims_missing, 'case_dims', NULL), if(case_weight_missing, 'case_weight', NULL)) END AS missing_fields
    FROM chargeback_shipment_links LEFT JOIN quality_at_shipment USING (shipment_id, line_id)
)
SELECT chargeback_id, amount, coded.root_cause_archetype AS coded_archetype, missing_fields,
       if(missing_fields != '', 'item_setup_gap', coded.root_cause_archetype) AS root_cause_archetype,
       coalesce(amount * if(missing_fields != '', 0.8, fraction)::DECIMAL(20, 2), 0) AS prevention_value
FROM retailer_chargebacks JOIN linked USING (chargeback_id) LEFT JOIN root_causes AS coded USING (reason)
