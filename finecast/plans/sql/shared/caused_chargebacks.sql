-- All chargebacks, with archetype and fraction where the reason is known.
SELECT *, date_trunc('month', month)::DATE AS charge_month, coalesce(amount, 0) AS loss
FROM retailer_chargebacks LEFT JOIN root_causes USING (reason)
