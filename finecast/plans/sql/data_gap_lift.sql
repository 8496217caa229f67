WITH hits AS (
    SELECT shipment_id, line_id, root_cause_archetype, sum(loss) AS loss
    FROM chargeback_shipment_links JOIN caused_chargebacks USING (chargeback_id) GROUP BY ALL
)
SELECT field, cause.root_cause_archetype,
       count(*) FILTER (gaps[field_no]) AS n_gap_lines, count(*) FILTER (NOT list_bool_or(gaps)) AS n_clean_lines,
       count(loss) FILTER (gaps[field_no]) / nullif(n_gap_lines, 0) AS gap_rate,
       count(loss) FILTER (NOT list_bool_or(gaps)) / nullif(n_clean_lines, 0) AS clean_rate,
       gap_rate / nullif(clean_rate, 0) AS lift,
       coalesce(sum(loss) FILTER (gaps[field_no]), 0)::DECIMAL(28, 2) AS gap_amount
FROM (SELECT DISTINCT field, field_no, root_cause_archetype FROM root_causes, product_fields) AS cause
LEFT JOIN charged_lines AS line ON gaps[field_no] OR NOT list_bool_or(gaps)
LEFT JOIN hits USING (shipment_id, line_id, root_cause_archetype)
GROUP BY field, cause.root_cause_archetype
