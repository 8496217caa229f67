WITH snapshots AS (
    SELECT sku, count(DISTINCT snapshot_date) AS n_dates, count(*) AS n_rows,
           min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
           count(DISTINCT snapshot_date) FILTER (data_quality_score IS DISTINCT FROM
               (gtin14_present IS TRUE)::INT + (upc_present IS TRUE)::INT
               + (case_dims_present IS TRUE)::INT + (case_weight_present IS TRUE)::INT) AS n_bad
    FROM product_master_history GROUP BY sku
), shipped AS (
    SELECT sku, count(*) FILTER (first_snapshot IS NULL OR ship_date < first_snapshot) AS n_early
    FROM shipment_lines LEFT JOIN snapshots USING (sku) WHERE sku IS NOT NULL GROUP BY sku
)
SELECT sku, coalesce(n_dates, 0) AS n_snapshots, coalesce(n_rows - n_dates, 0) AS n_repeats,
       first_snapshot, last_snapshot, coalesce(n_bad, 0) AS n_bad_scores, coalesce(n_early, 0) AS n_uncovered_lines,
       n_repeats + n_bad_scores + n_uncovered_lines = 0 AS passed
FROM snapshots FULL JOIN shipped USING (sku)
