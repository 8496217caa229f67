SELECT sku || '__' || retailer || '__' || coalesce(ship_date, '') AS entry_key,
       count(*) OVER (PARTITION BY entry_key) AS n_entries, line_id, dollar_exposure, risk_tier, attribution_string
FROM risk_ledger
QUALIFY row_number() OVER (PARTITION BY entry_key ORDER BY dollar_exposure DESC NULLS LAST, line_id) = 1
