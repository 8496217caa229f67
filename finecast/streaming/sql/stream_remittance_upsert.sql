SELECT chargeback_id, retailer_id, sku, chargeback_date, amount, reason, record_id
FROM remittance_intake JOIN remittance_lines USING (record_id) WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY chargeback_id ORDER BY sent_at DESC, record_id DESC) = 1
