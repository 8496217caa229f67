WITH reports AS (
    SELECT DISTINCT *, (
        SELECT min(changed_at)::DATE FROM product_change_log AS change
        WHERE change.sku = report.sku AND change.field = report.field
          AND new_value IS NOT NULL AND changed_at > raised_at
    ) AS repaired_on, error_code IN ('VALUE_MISSING', 'VALUE_MISMATCH') AS is_data_error
    FROM edi_exceptions AS report
)
SELECT shipment_id, line_id, count(exception_id) AS n_exceptions,
       count(*) FILTER (error_code = 'ASN_REJECTED') AS n_asn_errors, count(*) FILTER (is_data_error) AS n_data_errors,
       count(*) FILTER (is_data_error AND (repaired_on < ship_date) IS NOT TRUE) AS n_unrepaired,
       min(ship_date - raised_at::DATE)::INT AS days_since_exception
FROM shipment_lines AS line
LEFT JOIN reports ON reports.sku = line.sku AND reports.retailer_id = line.retailer_id
    AND ship_date - raised_at::DATE BETWEEN 1 AND 90
GROUP BY ALL
