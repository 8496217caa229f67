WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY dollar_exposure DESC NULLS LAST, line_id) - 1 AS place FROM risk_ledger
), raised AS (
    SELECT line_id, sum(greatest(round(contribution, 6), 0)) AS positive FROM rule_contributions GROUP BY line_id
)
SELECT output_name, line_id, (place // 1000 + 1)::INT AS page_no, (place % 1000 + 1)::INT AS "position",
       sku, retailer, ship_date, probability, dollar_exposure, attribution_string, risk_tier,
       if(output_name = 'whatif_payload', positive, NULL) AS positive_contribution
FROM placed JOIN raised USING (line_id), (VALUES ('risk_ledger'), ('whatif_payload')) AS outputs(output_name)
