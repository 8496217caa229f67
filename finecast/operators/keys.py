"""Column names shared across operators."""

# Composite key of a shipment line. A shipment includes every line of its order.
LINE_KEY = ("shipment_id", "line_id")
# Sort key that defines a total chronological order of shipment lines.
SHIPMENT_SORT_KEY = ("ship_date", "shipment_id", "line_id")
# Join key for chargebacks, which reference a SKU-retailer pair but no order.
PAIR_KEY = ("sku", "retailer_id")

LABEL = "chargeback"
PRIOR_RATE = "sku_prior_chargeback_rate"
PROBABILITY = "chargeback_probability"
UNKNOWN_RETAILER = "UNKNOWN"
