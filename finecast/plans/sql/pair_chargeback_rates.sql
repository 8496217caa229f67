WITH shipped AS (
    SELECT sku, retailer_id, sum(n) AS n, sum(line_total) AS value
    FROM (SELECT sku, retailer_id, line_id, line_total, count(*) AS n FROM shipment_lines GROUP BY ALL) GROUP BY ALL
), charged AS (
    SELECT sku, retailer_id, count(*) AS n, sum(amount) AS value FROM retailer_chargebacks GROUP BY ALL
)
SELECT sku, retailer_id, coalesce(shipped.n, 0)::BIGINT AS n_lines,
       coalesce(shipped.value, 0)::DECIMAL(28, 2) AS shipped_value, coalesce(charged.n, 0) AS n_chargebacks,
       coalesce(charged.value, 0)::DECIMAL(28, 2) AS chargeback_amount,
       n_chargebacks / nullif(n_lines, 0) AS chargebacks_per_line,
       CASE WHEN shipped_value > 0 THEN chargeback_amount::DOUBLE / shipped_value END AS loss_share
FROM shipped FULL JOIN charged USING (sku, retailer_id) WHERE sku IS NOT NULL AND retailer_id IS NOT NULL
