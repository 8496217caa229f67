SELECT *, (row_number() OVER (ORDER BY dollar_exposure DESC NULLS LAST, line_id) - 1) // 5000 + 1 AS page
FROM risk_ledger
