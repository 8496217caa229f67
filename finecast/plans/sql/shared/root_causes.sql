-- Each reason code with its archetype and that archetype's preventable fraction.
SELECT * FROM (VALUES
    ('label_fine', 'data_compliance_error', 0.8),
    ('receiving_discrepancy', 'data_compliance_error', 0.8),
    ('damaged', 'logistics_overage', 0.7),
    ('short_ship', 'logistics_overage', 0.7),
    ('late_delivery', 'asn_timing_infraction', 0.7),
    ('pricing_error', 'pricing_discrepancy', 0.6)
) AS causes(reason, root_cause_archetype, fraction)
