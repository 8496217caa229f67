WITH sizes(subject, n, least_rows, most_rows) AS (
    SELECT 'retailer_chargebacks', count(*), 5000, 7000 FROM retailer_chargebacks
    UNION ALL SELECT 'retailer_deductions', count(*), 10000, 20000 FROM retailer_deductions
    UNION ALL SELECT 'retailer_shipments', count(*), 40000, 50000 FROM retailer_shipments
    UNION ALL SELECT 'product_master', count(*), 20, 50 FROM product_master
    UNION ALL SELECT 'distribution_log', count(*), 10, 1000 FROM distribution_log
    UNION ALL SELECT 'retailer_deduction_codes', count(*), 5, 100 FROM retailer_deduction_codes
), spans(subject, extremes) AS (
    SELECT 'retailer_shipments.ship_date', [min(ship_date), max(ship_date)] FROM retailer_shipments
    UNION ALL SELECT 'retailer_chargebacks.month', [min(month), max(month)] FROM retailer_chargebacks
), filled AS (
    SELECT * FROM (SELECT count(*) AS n_rows, count(COLUMNS('gtin|upc|case|weight|dim|length')) FROM product_master)
    UNPIVOT (n_filled FOR subject IN (COLUMNS(* EXCLUDE (n_rows))))
)
SELECT 'row_count' AS measure, subject, n, NULL::DOUBLE AS rate, NULL::DATE AS date_value,
       n BETWEEN least_rows AND most_rows AS ok
FROM sizes
UNION ALL
SELECT unnest(['min_date', 'max_date']), subject, NULL, NULL, unnest(extremes), NULL FROM spans
UNION ALL
SELECT 'null_count', subject, n_rows - n_filled, (n_rows - n_filled) / greatest(n_rows, 1), NULL, NULL FROM filled
UNION ALL
SELECT 'window_match', 'retailer_chargebacks', count(*) FILTER (n_partners > 0) AS n_matched,
       n_matched / greatest(count(*), 1) AS share, NULL, share >= 0.5
FROM window_pairs
