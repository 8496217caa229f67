SELECT retailer_id, charge_quarter, root_cause_archetype, count(*) AS n_chargebacks,
       sum(loss)::DECIMAL(28, 2) AS historical_loss, sum(preventable)::DECIMAL(30, 4) AS prevention_value
FROM (
    SELECT coalesce(retailer_id, 'unknown') AS retailer_id,
           coalesce(year(month) || '-Q' || quarter(month), 'unknown') AS charge_quarter,
           coalesce(root_cause_archetype, 'unmapped') AS root_cause_archetype,
           loss, loss::DECIMAL(28, 2) * coalesce(fraction, 0.0) AS preventable
    FROM caused_chargebacks
)
GROUP BY CUBE (retailer_id, charge_quarter, root_cause_archetype) HAVING count(*) > 0
