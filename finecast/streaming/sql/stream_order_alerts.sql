SELECT scored.* EXCLUDE (order_date, order_value),
       array_to_string(list_where(['gtin14', 'upc', 'case_dims', 'case_weight'], gaps), ',') AS missing_fields
FROM rule_scored_orders AS scored JOIN open_lines USING (line_id) WHERE risk_tier <> 'LOW'
