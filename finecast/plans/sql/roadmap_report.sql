WITH figures AS (
    SELECT priority, figure, amount,
           if(amount >= 1000000, million_digits, 0) AS digits,
           CASE WHEN amount >= 1000000 THEN 'M' WHEN amount >= 1000 THEN 'K' ELSE '' END AS unit,
           (10 ** (CASE unit WHEN 'M' THEN 10 WHEN 'K' THEN 7 ELSE 4 END - digits))::HUGEINT AS step,
           (abs(amount) * 10000)::HUGEINT AS size
    FROM prevention_roadmap, LATERAL (VALUES
        ('loss', historical_loss, 2), ('value', prevention_value, 2), ('sheet', prevention_value, 1)
    ) AS shown(figure, amount, million_digits)
), worded AS (
    SELECT priority, figure,
           (sign(amount) * (size // step + (2 * (size % step) + (size // step) % 2 > step)::INT))::VARCHAR AS steps,
           '$' || if(digits = 0, steps, left(steps, -digits) || '.' || right(steps, digits)) || unit AS text
    FROM figures
)
SELECT priority,
       CASE root_cause_archetype
           WHEN 'data_compliance_error' THEN 'Data Compliance Error' WHEN 'logistics_overage' THEN 'Logistics Overage'
           WHEN 'asn_timing_infraction' THEN 'ASN Timing Infraction' ELSE 'Pricing Discrepancy' END AS root_cause,
       n_amounts AS chargeback_count, (preventability_fraction * 100)::INT || '%' AS preventable_text,
       max(text) FILTER (figure = 'loss') AS loss_text, max(text) FILTER (figure = 'value') AS value_text,
       max(text) FILTER (figure = 'sheet') AS sheet_value_text
FROM prevention_roadmap JOIN chargebacks_by_archetype USING (root_cause_archetype) JOIN worded USING (priority)
GROUP BY ALL
