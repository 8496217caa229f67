WITH sides AS (
    SELECT month, reason, amount, false AS is_after FROM retailer_chargebacks
    UNION ALL
    SELECT month, reason, amount, true FROM chargeback_upsert
)
SELECT date_trunc('month', month)::DATE AS charge_month, root_cause_archetype,
       count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
       coalesce(sum(amount) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS loss_before,
       coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(28, 2) AS loss_after,
       (fraction * (loss_after - loss_before))::DECIMAL(30, 4) AS prevention_change
FROM sides JOIN root_causes USING (reason)
GROUP BY charge_month, root_cause_archetype, fraction
HAVING n_before <> n_after OR loss_before <> loss_after
