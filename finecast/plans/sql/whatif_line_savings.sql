SELECT line_id, reduction, greatest(probability - reduction, 0) AS plain_probability,
       if(reduction = 0, probability, 1 / (1 + exp(reduction - ln(probability / (1 - probability)))))
           AS odds_probability,
       (probability - plain_probability) * dollar_exposure / probability AS plain_savings,
       (probability - odds_probability) * dollar_exposure / probability AS odds_savings
FROM (
    SELECT *, greatest(shap_gtin14_missing, 0) + greatest(shap_case_dims_missing, 0) AS reduction FROM whatif_payload
)
