WITH parts AS (
    SELECT shipment_id, line_id, ship_date, chargeback,
           if(row_number() OVER (ORDER BY ship_date, shipment_id, line_id) <= count(*) OVER () * 4 // 5,
              'train', 'test') AS split
    FROM rated_lines
)
SELECT *, CASE WHEN split = 'train' THEN count(*) OVER part
    / (count(DISTINCT chargeback) OVER part * count(*) OVER (PARTITION BY split, chargeback)) END AS sample_weight
FROM parts WINDOW part AS (PARTITION BY split)
