"""Human-readable feature descriptions and explanations of an order line's top risk factor."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    concat,
    element_at,
    lit,
    when,
)

from finecast.functions.basics import ColumnLike
from finecast.functions.text import format_percent

RETAILER_PREFIX = "retailer_"
# Prepended to a feature name to form the name of its contribution column.
CONTRIBUTION_PREFIX = "shap_"

# The (label, cause) pair used for each feature in explanations.
FEATURE_DESCRIPTIONS = {
    "asn_sent_late": ("Late ASN", "ASN timing error"),
    "data_quality_score": ("Low data quality score", "data compliance error"),
    "gtin14_missing": ("Missing GTIN-14", "data compliance error"),
    "upc_missing": ("Missing UPC", "data compliance error"),
    "case_dims_missing": ("Missing case dimensions", "logistics audit"),
    "case_weight_missing": ("Missing case weight", "logistics audit"),
    "days_late": ("Late delivery", "delivery timing"),
    "all_labels_scannable": ("Label compliance issue", "labeling error"),
    "ship_month": ("Shipment month", "seasonal timing"),
    "ship_quarter": ("Shipment quarter", "seasonal timing"),
    "sku_prior_chargeback_rate": ("Prior chargeback history", "historical pattern"),
}


def describe_feature(feature: str) -> tuple[str, str]:
    """Return a feature's label and cause. Unlisted features get a label derived from their name."""
    if feature.startswith(RETAILER_PREFIX):
        return (
            f"Retailer {feature.removeprefix(RETAILER_PREFIX)}",
            "retailer relationship",
        )
    return FEATURE_DESCRIPTIONS.get(
        feature, (feature.replace("_", " ").title(), "unknown")
    )


def top_contribution_position(contributions: ColumnLike) -> Column:
    """Return the 1-based index of an array's largest positive value, or of its minimum if none is positive.

    Ties resolve to the first occurrence.
    """
    max_contribution = array_max(contributions)
    top_contribution = when(max_contribution > 0, max_contribution).otherwise(
        array_min(contributions)
    )
    return array_position(contributions, top_contribution).cast("int")


def format_attribution(
    features: Sequence[str], position: Column, probability: ColumnLike
) -> Column:
    """Such as "Late ASN → ASN timing error → 62% probability within 14 days", for the feature at a position."""
    prefixes = lit([" → ".join(describe_feature(feature)) for feature in features])
    return concat(
        element_at(prefixes, position),
        lit(" → "),
        format_percent(probability),
        lit(" probability within 14 days"),
    )
