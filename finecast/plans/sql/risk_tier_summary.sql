WITH tiers AS (
    SELECT risk_tier, count(*) AS n_lines, coalesce(sum(dollar_exposure), 0)::DECIMAL(28, 2) AS total_exposure
    FROM risk_ledger GROUP BY risk_tier
)
SELECT *, coalesce(total_exposure::DOUBLE / nullif(sum(total_exposure) OVER (), 0), 0) AS exposure_share,
       CASE WHEN total_exposure >= 1e6 THEN printf('$%.2fM', round_even(total_exposure::DOUBLE / 1e4, 0) / 100)
            WHEN total_exposure >= 1e3 THEN printf('$%.0fK', round_even(total_exposure::DOUBLE / 1e3, 0))
            ELSE printf('$%.0f', round_even(total_exposure::DOUBLE, 0)) END AS exposure_text,
       printf('%.1f%%', round_even(exposure_share * 1000, 0) / 10) AS share_text
FROM tiers
