"""Declared schemas of the source tables."""

TABLE_SCHEMAS = {
    "retailer_orders": "order_id string, retailer_id string, requested_ship_date date, po_date date",
    "retailer_order_lines": (
        "line_id bigint, order_id string, sku string, units_ordered double, line_total decimal(18,2)"
    ),
    "retailer_shipments": (
        "shipment_id string, order_id string, ship_date date, delivery_date date, "
        "asn_sent boolean, asn_sent_late boolean, all_labels_scannable boolean"
    ),
    "retailer_chargebacks": (
        "chargeback_id string, retailer_id string, sku string, month date, "
        "amount decimal(18,2), reason string"
    ),
    "remittance_lines": "record_id bigint, file_name string, sent_at timestamp_ntz, raw_line string",
    "retailer_deductions": (
        "deduction_id string, retailer_id string, order_id string, code_id string, "
        "deduction_date date, amount decimal(18,2)"
    ),
    "retailer_deduction_codes": "code_id string, deduction_type string, description string",
    "retailers": "retailer_id string, retailer_name string",
    "product_master": (
        "sku string, product_name string, gtin14 string, upc string, case_pack_qty int, "
        "unit_weight_lbs double, case_weight_lbs double, case_length_in double, "
        "case_width_in double, case_height_in double, last_updated timestamp_ntz"
    ),
    "product_master_history": (
        "sku string, snapshot_date date, gtin14_present boolean, upc_present boolean, "
        "case_dims_present boolean, case_weight_present boolean, data_quality_score int"
    ),
    "distribution_log": "sku string, store_id string, authorized_date date, deauthorized_date date",
    "product_change_log": (
        "change_id bigint, sku string, changed_at timestamp_ntz, field string, old_value string, new_value string"
    ),
    "edi_exceptions": (
        "exception_id bigint, retailer_id string, sku string, raised_at timestamp_ntz, error_code string, field string"
    ),
    "documents": "doc_id bigint, text string, source string",
}
