SELECT chargeback_id, shipment_id, line_id, ship_date FROM chargeback_shipment_links WHERE line_id IS NOT NULL
