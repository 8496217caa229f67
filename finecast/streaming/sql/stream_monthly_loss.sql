SELECT retailer_id, charge_month, coalesce(root_cause_archetype, 'unmapped') AS root_cause_archetype,
       count(*) AS n_chargebacks, sum(loss)::DECIMAL(28, 2) AS historical_loss,
       (sum(loss) * coalesce(max(fraction), 0.0))::DECIMAL(30, 4) AS prevention_value
FROM caused_chargebacks GROUP BY 1, 2, 3
