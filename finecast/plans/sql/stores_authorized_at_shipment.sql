SELECT day.*, count(DISTINCT store_id) AS n_stores
FROM (SELECT sku, ship_date, count(*) AS n_lines FROM shipment_lines WHERE sku IS NOT NULL GROUP BY ALL) AS day
LEFT JOIN distribution_log AS period ON period.sku = day.sku
    AND authorized_date <= ship_date AND ship_date < coalesce(deauthorized_date, 'infinity')
GROUP BY ALL
