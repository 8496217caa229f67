WITH unfilled AS (
    SELECT frame.*, split, if(isnan(line.units_ordered), NULL, line.units_ordered) AS raw_units,
           quality.data_quality_score::DOUBLE AS raw_score,
           CASE WHEN frame.sku IS NOT NULL AND retailer_id IS NOT NULL THEN coalesce(
               avg(frame.chargeback) OVER (PARTITION BY frame.sku, retailer_id ORDER BY frame.ship_date
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING),
               avg(frame.chargeback) FILTER (split = 'train') OVER (), 0) END AS raw_rate
    FROM training_features AS frame
    JOIN temporal_split USING (shipment_id, line_id)
    JOIN quality_at_shipment AS quality USING (shipment_id, line_id)
    JOIN retailer_order_lines AS line USING (line_id)
), listed AS (
    SELECT split, chargeback, unnest(['units_ordered', 'data_quality_score', 'sku_prior_chargeback_rate']) AS feature,
           unnest([units_ordered, data_quality_score, sku_prior_chargeback_rate]) AS original,
           unnest([raw_units, raw_score, raw_rate]) AS raw
    FROM unfilled
), filled AS (
    SELECT *, coalesce(raw, avg(raw) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS rebuilt FROM listed
)
SELECT feature, split, count(*) AS n_rows, count(*) FILTER (abs(rebuilt - original) > 1e-9) AS n_changed,
       avg(abs(rebuilt - original)) AS mean_abs_change,
       if(min(original) < max(original) AND min(chargeback) < max(chargeback), corr(original, chargeback), NULL)
           AS correlation_before,
       if(min(rebuilt) < max(rebuilt) AND min(chargeback) < max(chargeback), corr(rebuilt, chargeback), NULL)
           AS correlation_after
FROM filled GROUP BY feature, split
