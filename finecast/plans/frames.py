"""Specs for all datasets that the batch jobs write to their output directory."""

from finecast.sources.schemas import TABLE_SCHEMAS
from finecast.sources.workspace import Frame

# Intermediate datasets read by downstream steps. If no schema is declared, it is inferred from the files.
CHARGEBACKS = Frame(
    "chargebacks",
    schema=TABLE_SCHEMAS["retailer_chargebacks"] + ", chargeback_date date",
)
DEDUCTION_CODES = Frame(
    "deduction_codes", schema=TABLE_SCHEMAS["retailer_deduction_codes"]
)
HARMONIZED_CHARGEBACKS = Frame(
    "chargebacks_harmonized",
    schema="chargeback_id string, retailer_id string, sku string, chargeback_date date, amount decimal(18,2), "
    "reason string, root_cause_archetype string",
)
HARMONIZED_CODES = Frame("deduction_codes_harmonized")
TRAINING = Frame("training_features")
SYNTHETIC_TRAINING = Frame("training_features_synthetic")
LEAK_FREE_TRAINING = Frame("training_features_leak_free")
FEATURE_CATALOG = Frame("feature_catalog")
TRAINING_CONTRIBUTIONS = Frame("training_contributions")
TRAINING_ATTRIBUTIONS = Frame("training_attributions")
OPEN_ORDER_INPUTS = Frame("open_order_inputs")
SCORED_ORDERS = Frame("scored_orders")
ORDER_CONTRIBUTIONS = Frame("order_contributions")
CALIBRATED_ORDERS = Frame("calibrated_orders")
SETUP_GAP_ROADMAP = Frame("prevention_roadmap_with_setup_gaps")
ROADMAP = Frame(
    "prevention_roadmap",
    schema="root_cause_archetype string, historical_loss decimal(28,2), preventability_fraction double, "
    "prevention_value decimal(30,4), priority int, fix_description string",
)
MODEL_FOLDER = "risk_model"
TRAINING_SAVEPOINTS_FOLDER = "training_features_savepoints"

# Target tables for merging corrections.
ACCEPTED_REMITTANCES = Frame("remittances_accepted")
QUARANTINE = Frame("remittances_quarantine")
CHARGEBACK_TABLE = Frame("chargeback_table")
MONTHLY_LOSSES = Frame("monthly_losses")
LABELS = Frame("shipment_labels")
PRODUCT_HISTORY = Frame("product_history")

# Datasets consumed by the risk app, in JSON Lines format.
_LEDGER_FIELDS = (
    "line_id bigint, sku string, retailer string, ship_date string, probability double, "
    "dollar_exposure decimal(18,2), attribution_string string, risk_tier string"
)
LEDGER = Frame("published/risk_ledger", "json", _LEDGER_FIELDS)
LEDGER_PAGES_FOLDER = "published/risk_ledger_pages"
APP_BUNDLE_FOLDER = "published/app_bundle"
PAYLOAD = Frame(
    "published/whatif_payload",
    "json",
    f"{_LEDGER_FIELDS}, shap_values map<string,double>",
)
SUMMARY = Frame(
    "published/headline_summary",
    "json",
    "total_chargeback_amount decimal(28,2), total_preventable decimal(28,2), preventable_pct double, "
    "root_cause_counts map<string,bigint>, model_auc double",
    lenient=True,
)

# Datasets consumed by the reports.
ROADMAP_CSV = Frame("published/prevention_roadmap", "csv", ROADMAP.schema)
BY_ARCHETYPE_CSV = Frame(
    "published/chargebacks_by_archetype",
    "csv",
    "root_cause_archetype string, n_amounts bigint, total_amount decimal(28,2), mean_amount decimal(18,2)",
)
PERFORMANCE_CSV = Frame(
    "model_performance",
    "csv",
    "auc double, precision double, recall double, n_train bigint, n_test bigint, gate_passed boolean",
)

TOKEN_HITS_CSV = Frame(
    "token_hits", "csv", "line_no int, token string, path string, excerpt string"
)

# Source profiling results.
ROW_COUNTS_CSV = Frame(
    "profile/row_counts", "csv", "subject string, n bigint, ok boolean"
)
NULL_RATES_CSV = Frame(
    "profile/null_rates", "csv", "subject string, n bigint, rate double"
)
MATCH_RATES_CSV = Frame(
    "profile/match_rates", "csv", "subject string, n bigint, rate double, ok boolean"
)
