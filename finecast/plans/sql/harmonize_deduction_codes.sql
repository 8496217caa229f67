SELECT code_id, deduction_type, description,
       CASE WHEN deduction_type IN ('spoilage', 'pallet_fine') THEN 'logistics_overage'
            WHEN deduction_type IN ('slotting', 'promo_billback') THEN 'legitimate'
            ELSE root_cause_archetype END AS root_cause_archetype
FROM retailer_deduction_codes LEFT JOIN root_causes ON reason = deduction_type
