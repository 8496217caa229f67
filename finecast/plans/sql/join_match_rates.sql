WITH events AS (
    SELECT 'window' AS probe, n_partners FROM window_pairs
    UNION ALL
    SELECT 'order_id', (SELECT count(*) FROM retailer_shipments AS load WHERE load.order_id = deduction.order_id)
    FROM retailer_deductions AS deduction
)
SELECT probe, count(n_partners) AS n_events, coalesce(sum(n_partners), 0)::BIGINT AS n_pairs,
       count(*) FILTER (n_partners > 0) AS n_matched, coalesce(n_pairs / nullif(n_events, 0), 0) AS pair_rate,
       coalesce(n_matched / nullif(n_events, 0), 0) AS match_rate, match_rate >= 0.5 AS usable
FROM (VALUES ('window'), ('order_id')) AS probes(probe) LEFT JOIN events USING (probe)
GROUP BY probe
