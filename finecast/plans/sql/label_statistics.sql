WITH nearest AS (
    SELECT shipment_id, line_id, month - ship_date AS lag_days
    FROM retailer_chargebacks JOIN shipment_lines USING (retailer_id, sku)
    WHERE month - ship_date BETWEEN 1 AND 120
    QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY ship_date DESC, shipment_id DESC, line_id DESC) = 1
), counts AS (
    SELECT window_days, (SELECT count(*) FROM retailer_chargebacks) AS n_chargebacks, count(line_id) AS n_linked,
           (SELECT count(*) FROM shipment_lines) AS n_lines,
           count(DISTINCT line_id || '/' || shipment_id) AS n_positive
    FROM (VALUES (30), (60), (90), (120)) AS windows(window_days) LEFT JOIN nearest ON lag_days <= window_days
    GROUP BY window_days
)
SELECT *, coalesce(n_positive / nullif(n_chargebacks, 0), 0) AS match_rate,
       coalesce(n_positive / nullif(n_lines, 0), 0) AS prevalence
FROM counts
