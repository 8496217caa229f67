WITH words(place, feature, opening) AS (VALUES
    (1, 'asn_sent_late', 'Late ASN → ASN timing error'),
    (2, 'data_quality_score', 'Low data quality score → data compliance error'),
    (3, 'gtin14_missing', 'Missing GTIN-14 → data compliance error'),
    (4, 'upc_missing', 'Missing UPC → data compliance error'),
    (5, 'case_dims_missing', 'Missing case dimensions → logistics audit'),
    (6, 'case_weight_missing', 'Missing case weight → logistics audit'),
    (7, 'days_late', 'Late delivery → delivery timing')
)
SELECT line_id, feature AS top_feature,
       opening || ' → ' || round_even(100 * chargeback_probability, 0)::INT || '% probability within 14 days'
           AS attribution
FROM rule_scored_orders JOIN rule_contributions USING (line_id) JOIN words USING (feature)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY contribution > 0 DESC, abs(contribution) DESC, place) = 1
