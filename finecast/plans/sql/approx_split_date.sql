SELECT train_percent, min(ship_date) AS cut_date, max(n) AS n_lines
FROM (SELECT ship_date, row_number() OVER (ORDER BY ship_date) AS place, count(*) OVER () AS n FROM shipment_lines)
JOIN (VALUES (20), (40), (60), (80)) AS cuts(train_percent) ON place * 100 >= n * train_percent
GROUP BY train_percent
