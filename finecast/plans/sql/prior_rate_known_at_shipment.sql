WITH ship_days AS (
    SELECT sku, retailer_id, ship_date,
           sum(count(*)) OVER (PARTITION BY sku, retailer_id ORDER BY ship_date) - count(*) AS n_prior
    FROM shipment_lines GROUP BY sku, retailer_id, ship_date
), charged AS (
    SELECT sku, retailer_id, line.ship_date, min(line.ship_date + lag_days) AS first_charged
    FROM chargeback_shipment_links JOIN shipment_lines AS line USING (shipment_id, line_id)
    GROUP BY shipment_id, line_id, sku, retailer_id, line.ship_date
), known AS (
    SELECT *, (SELECT count(*) FROM charged
               WHERE charged.sku = day.sku AND charged.retailer_id = day.retailer_id
                 AND charged.ship_date < day.ship_date AND first_charged <= day.ship_date) AS n_known
    FROM ship_days AS day
)
SELECT shipment_id, line_id, coalesce(known.n_prior, 0)::BIGINT AS n_prior, coalesce(known.n_known, 0) AS n_known,
       known.n_known / nullif(known.n_prior, 0) AS known_rate
FROM shipment_lines LEFT JOIN known USING (sku, retailer_id, ship_date)
