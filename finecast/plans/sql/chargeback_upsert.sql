SELECT chargeback_id, retailer_id, sku, month, amount, reason, 'kept' AS origin
FROM retailer_chargebacks ANTI JOIN stream_remittance_upsert USING (chargeback_id)
UNION ALL
SELECT chargeback_id, retailer_id, sku, chargeback_date, amount, reason,
       if(chargeback_id IN (SELECT chargeback_id FROM retailer_chargebacks), 'updated', 'inserted')
FROM stream_remittance_upsert
