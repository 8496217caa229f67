SELECT coalesce(sum(historical_loss), 0)::DECIMAL(28, 2) AS total_loss,
       coalesce(sum(prevention_value), 0)::DECIMAL(30, 4) AS total_preventable,
       coalesce(total_preventable / nullif(total_loss, 0), 0)::DOUBLE AS preventable_share,
       count(*)::INT AS n_causes, total_loss::DOUBLE * 12 / 37 AS annual_loss,
       (total_loss * 0.40)::DECIMAL(30, 4) AS dispute_recovery,
       (total_preventable - dispute_recovery)::DECIMAL(30, 4) AS prevention_advantage
FROM prevention_roadmap
