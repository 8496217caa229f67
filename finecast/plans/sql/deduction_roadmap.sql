SELECT retailer_id, archetype AS root_cause_archetype, count(*) AS n_deductions,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS historical_loss,
       (historical_loss * CASE archetype
           WHEN 'data_compliance_error' THEN 0.8 WHEN 'pricing_discrepancy' THEN 0.6
           WHEN 'legitimate' THEN 0.2 WHEN 'unmapped' THEN 0.0 ELSE 0.7 END)::DECIMAL(30, 4) AS prevention_value
FROM (
    SELECT retailer_id, amount, coalesce(root_cause_archetype, 'unmapped') AS archetype
    FROM (SELECT DISTINCT * FROM retailer_deductions) LEFT JOIN harmonize_deduction_codes USING (code_id)
)
GROUP BY retailer_id, archetype
