SELECT retailer_id, date_trunc('week', ship_date)::DATE AS week_start, count(*) AS n_shipments,
       count(*) FILTER (asn_sent_late) AS n_late_asn, count(*) FILTER (NOT all_labels_scannable) AS n_bad_labels,
       avg(greatest(coalesce(delivery_date - requested_ship_date, 0), 0)) AS mean_days_late
FROM retailer_shipments JOIN retailer_orders USING (order_id) WHERE ship_date IS NOT NULL GROUP BY ALL
