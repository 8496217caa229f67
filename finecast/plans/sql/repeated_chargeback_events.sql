SELECT retailer_id, sku, month, count(*) AS n_chargebacks, sum(loss)::DECIMAL(28, 2) AS total_amount,
       count(*) FILTER (copy_no > 1) AS n_copies,
       sum(if(copy_no > 1, loss, 0))::DECIMAL(28, 2) AS copied_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY retailer_id, sku, month, reason, amount) AS copy_no
    FROM caused_chargebacks WHERE retailer_id IS NOT NULL AND sku IS NOT NULL AND month IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 2
