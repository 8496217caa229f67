SELECT feature AS measure, date_trunc('month', ship_date)::DATE AS period, count(*) AS n_rows,
       avg(value) AS period_mean, max(train_mean) AS train_mean, max(test_mean) AS test_mean
FROM feature_values
JOIN (
    SELECT feature, avg(value) FILTER (split = 'train') AS train_mean, avg(value) FILTER (split = 'test') AS test_mean
    FROM feature_values GROUP BY feature
) USING (feature)
WHERE feature NOT IN ('units_ordered', 'asn_sent', 'ship_month', 'ship_quarter', 'sku_prior_chargeback_rate')
GROUP BY 1, 2
