WITH scenarios AS (
    SELECT list_filter(['gtin14_missing', 'upc_missing', 'case_dims_missing', 'case_weight_missing', 'asn_sent_late'],
                       lambda name, place: (subset >> (place - 1)) & 1 = 1) AS fixes
    FROM range(32) AS subsets(subset)
), reductions AS (
    SELECT fixes, line_id, sum(contribution) AS reduction
    FROM scenarios LEFT JOIN rule_contributions ON contribution > 0 AND list_contains(fixes, feature) GROUP BY ALL
)
SELECT if(fixes = [], 'none', array_to_string(fixes, '+')) AS scenario,
       coalesce(sum(least(reduction, probability)), 0) AS prevented,
       coalesce(sum(least(reduction, probability) * dollar_exposure / probability), 0) AS savings,
       count(*) FILTER (risk_tier = 'HIGH') AS n_high_affected,
       least(coalesce(savings / (SELECT nullif(sum(dollar_exposure), 0) FROM risk_ledger), 0), 1) AS exposure_share
FROM reductions LEFT JOIN risk_ledger USING (line_id) GROUP BY fixes
