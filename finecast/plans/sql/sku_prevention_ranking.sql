WITH causes AS (
    SELECT sku, root_cause_archetype, sum(loss) AS loss, sum(loss) * fraction AS preventable
    FROM caused_chargebacks WHERE sku IS NOT NULL AND root_cause_archetype IS NOT NULL
    GROUP BY sku, root_cause_archetype, fraction
), products AS (
    SELECT sku, sum(loss)::DECIMAL(28, 2) AS historical_loss, sum(preventable)::DECIMAL(30, 4) AS prevention_value,
           first(root_cause_archetype ORDER BY preventable DESC, root_cause_archetype) AS top_archetype
    FROM causes GROUP BY sku
)
SELECT *, row_number() OVER ranking AS priority,
       coalesce(sum(prevention_value) OVER ranking / nullif(sum(prevention_value) OVER (), 0), 0)::DOUBLE
           AS cumulative_share
FROM products WINDOW ranking AS (ORDER BY prevention_value DESC, sku)
