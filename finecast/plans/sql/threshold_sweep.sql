WITH held_out AS (
    SELECT (rule_probability * 1000000)::INT AS ppm, charged.chargeback, linked_amount
    FROM rule_scored_lines JOIN charged_lines AS charged USING (shipment_id, line_id) WHERE split = 'test'
)
SELECT threshold_ppm, count(*) AS n_flagged, sum(chargeback)::BIGINT AS n_caught, n_caught / n_flagged AS "precision",
       coalesce(n_caught / (SELECT nullif(sum(chargeback), 0) FROM held_out), 0) AS recall,
       sum(linked_amount)::DECIMAL(28, 2) AS amount_caught
FROM (SELECT DISTINCT ppm AS threshold_ppm FROM held_out) JOIN held_out ON ppm >= threshold_ppm
GROUP BY threshold_ppm
