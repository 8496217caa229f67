WITH keywords(priority, keyword, suggested_archetype) AS (VALUES
    (1, 'asn', 'asn_timing_infraction'), (2, 'advance ship notice', 'asn_timing_infraction'),
    (3, 'case dimensions', 'logistics_overage'), (4, 'weight', 'logistics_overage'),
    (5, 'overage', 'logistics_overage'), (6, 'pallet', 'logistics_overage'),
    (7, 'gtin', 'data_compliance_error'), (8, 'barcode', 'data_compliance_error'),
    (9, 'upc', 'data_compliance_error'), (10, 'compliance', 'data_compliance_error')
)
SELECT chargeback_id, reason, amount, keyword, suggested_archetype
FROM (SELECT * FROM caused_chargebacks WHERE root_cause_archetype IS NULL)
LEFT JOIN keywords ON regexp_matches(
    lower(regexp_replace(reason, '[^[:ascii:]]', '?', 'g')), '(^|[^a-z])' || keyword || '([^a-z]|$)')
QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY priority) = 1
