WITH codes AS (
    SELECT 'reason' AS pathway, reason AS code, root_cause_archetype, count(*) OVER () AS n_all
    FROM caused_chargebacks
    UNION ALL
    SELECT 'deduction_type', deduction_type, root_cause_archetype, count(*) OVER () FROM harmonize_deduction_codes
)
SELECT pathway, code, count(*) AS n_rows, count(*) / max(n_all) AS row_share
FROM codes WHERE root_cause_archetype IS NULL GROUP BY pathway, code
