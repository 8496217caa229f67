WITH monthly AS (
    SELECT retailer_id, sku, reason, charge_month, count(*) AS n_chargebacks, sum(loss) AS loss
    FROM caused_chargebacks
    WHERE retailer_id IS NOT NULL AND sku IS NOT NULL AND reason IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT retailer_id, sku, reason, charge_month, n_chargebacks,
           (SELECT coalesce(sum(past.n_chargebacks), 0) / 6 FROM monthly AS past
            WHERE past.retailer_id = now.retailer_id AND past.sku = now.sku AND past.reason = now.reason
              AND datediff('month', past.charge_month, now.charge_month) BETWEEN 1 AND 6) AS baseline,
           loss::DECIMAL(28, 2) AS total_amount
    FROM monthly AS now
)
SELECT * FROM compared
WHERE n_chargebacks >= 3 AND n_chargebacks >= 2 * baseline
  AND charge_month >= (SELECT min(charge_month) FROM monthly) + INTERVAL 6 MONTH
