-- Labelled shipment lines with their prior rate, filled where the pair has a null.
WITH labelled AS (
    SELECT *, EXISTS (
        SELECT 1 FROM chargeback_shipment_links AS link
        WHERE link.shipment_id = line.shipment_id AND link.line_id = line.line_id
    )::INT AS chargeback
    FROM shipment_lines AS line
), rated AS (
    SELECT *, CASE WHEN sku IS NOT NULL AND retailer_id IS NOT NULL THEN coalesce(
        avg(chargeback) OVER (PARTITION BY sku, retailer_id ORDER BY ship_date, shipment_id, line_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        avg(chargeback) OVER ()) END AS rate
    FROM labelled
)
SELECT * EXCLUDE (rate), coalesce(rate, avg(rate) OVER ()) AS sku_prior_chargeback_rate FROM rated
