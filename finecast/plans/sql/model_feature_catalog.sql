SELECT *, NULL::VARCHAR AS retailer_id FROM (VALUES
    (1, 'asn_sent', 'Asn Sent', 'unknown'),
    (2, 'asn_sent_late', 'Late ASN', 'ASN timing error'),
    (3, 'units_ordered', 'Units Ordered', 'unknown'),
    (4, 'data_quality_score', 'Low data quality score', 'data compliance error'),
    (5, 'gtin14_missing', 'Missing GTIN-14', 'data compliance error'),
    (6, 'upc_missing', 'Missing UPC', 'data compliance error'),
    (7, 'case_dims_missing', 'Missing case dimensions', 'logistics audit'),
    (8, 'case_weight_missing', 'Missing case weight', 'logistics audit'),
    (9, 'days_late', 'Late delivery', 'delivery timing'),
    (10, 'all_labels_scannable', 'Label compliance issue', 'labeling error'),
    (11, 'ship_month', 'Shipment month', 'seasonal timing'),
    (12, 'ship_quarter', 'Shipment quarter', 'seasonal timing'),
    (13, 'sku_prior_chargeback_rate', 'Prior chargeback history', 'historical pattern')
) AS fixed("position", feature, label, cause)
UNION ALL
SELECT 13 + row_number() OVER (ORDER BY retailer_id)::INT, 'retailer_' || suffix, 'Retailer ' || suffix,
       'retailer relationship', retailer_id
FROM (
    SELECT DISTINCT retailer_id, regexp_replace(retailer_id, '[^A-Za-z0-9]', '_', 'g') AS suffix
    FROM shipment_lines WHERE retailer_id IS NOT NULL
)
