WITH factors AS (
    SELECT line_id, field || '_missing' AS feature, if(gaps[field_no], factor, 1)::DOUBLE AS factor
    FROM open_lines, product_fields
    UNION ALL SELECT line_id, 'data_quality_score', score_factor FROM open_lines JOIN gap_risks USING (gaps)
    UNION ALL SELECT line_id, unnest(['asn_sent_late', 'days_late']), 1 FROM open_lines
)
SELECT line_id, feature, round(ln(factor) - avg(ln(factor)) OVER (PARTITION BY feature), 6) + 0.0 AS contribution
FROM factors
