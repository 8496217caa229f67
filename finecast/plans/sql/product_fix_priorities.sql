WITH fixes AS (
    SELECT sku, field, count(*) AS n_lines,
           sum(greatest(order_value, 0) * now.probability)::DECIMAL(38, 8) AS exposure_now,
           sum(greatest(order_value, 0) * fixed.probability)::DECIMAL(38, 8) AS exposure_after
    FROM open_lines AS line
    JOIN product_fields ON line.gaps[field_no]
    JOIN gap_risks AS now ON now.gaps = line.gaps
    JOIN gap_risks AS fixed ON fixed.gaps = list_transform(line.gaps, lambda gap, place: gap AND place <> field_no)
    WHERE sku IS NOT NULL GROUP BY ALL
)
SELECT *, exposure_now - exposure_after AS savings, row_number() OVER (ORDER BY savings DESC, sku, field) AS priority
FROM fixes
